"""Small input builders shared by the tests."""

import io
import zipfile


def make_zip(members):
    """ZIP bytes with the given (name, bytes) members in order."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, data in members:
            zf.writestr(name, data)
    return buf.getvalue()
