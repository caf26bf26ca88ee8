"""filingkit: Spark jobs over company filings with interactive (XBRL) data.

The package turns monthly filing feeds into a typed filing index, keeps a
mirror of filing archives, extracts cover pages and company-specific facts
from the archives, and answers company and filing look-ups.  Every job is a
function from DataFrames (or table paths) to a DataFrame, so Catalyst sees
the whole plan; Python runs only where bytes are decoded, unzipped or parsed.
"""

__version__ = "0.1.0"
