"""The decimal-point rule and number typing of fact values."""

import pytest
from pyspark.sql import functions as F

from filingkit.operators.facts import typed_value

CASES = [
    # text, decimals, value_num, value_text, error
    ("1234000", "-3", 1234.0, None, None),
    ("-1234000", "-3", -1234.0, None, None),
    ("5000000", "-6", 5.0, None, None),
    ("500", "-3", 500.0, None, None),
    ("-500", "-3", -0.5, None, None),
    ("-50", "-3", -50.0, None, None),
    ("1234", "2", 12.34, None, None),
    ("12.34", "2", 12.34, None, None),
    ("1234.5", "-3", 1234.5, None, None),
    ("42", "0", 42.0, None, None),
    ("1234000", "INF", 1234000.0, None, None),
    ("1e3", None, 1000.0, None, None),
    ("", None, 0.0, None, None),
    ("", "INF", 0.0, None, None),
    ("true", None, None, "true", None),
    ("1,000", None, None, "1,000", None),
    ("1d", None, None, "1d", None),
    ("nan", None, None, "nan", None),
    ("½", None, None, "½", None),
    (" 42 ", None, 42.0, None, None),
    ("", "-3", None, None, "bad value"),
    ("n/a", "2", None, None, "bad value"),
    ("12", "inf", None, None, "bad decimals"),
    ("12", "x", None, None, "bad decimals"),
    ("12", "-99999999999999999999999", 12.0, None, None),
    (" 1234", "2", 12.34, None, None),
]


@pytest.fixture(scope="module")
def typed(spark):
    df = spark.createDataFrame([(i, t, d) for i, (t, d, *_rest) in enumerate(CASES)], "i int, t string, d string")
    num, txt, err = typed_value(F.col("t"), F.col("d"))
    return {r.i: r for r in df.select("i", num.alias("num"), txt.alias("txt"), err.alias("err")).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_value_rule(typed, i):
    text, decimals, num, txt, err = CASES[i]
    row = typed[i]
    assert row.err == err, (text, decimals)
    assert row.txt == txt, (text, decimals)
    if num is None:
        assert row.num is None
    else:
        assert row.num == pytest.approx(num), (text, decimals)


def test_value_rule_matches_python_statement(spark):
    import re

    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    number = re.compile(r"^[ \t\n\r\f\v]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r\f\v]*$")

    def rule(t, d):
        if d is not None and d != "INF":
            if not re.fullmatch(r"[+-]?[0-9]+", d):
                return None, None, "bad decimals"
            cut = len(t) - abs(int(d))
            s = t[:cut] + "." + t[cut:] if cut > 0 and "." not in t else t
            return (float(s), None, None) if number.match(s) else (None, None, "bad value")
        if t == "":
            return 0.0, None, None
        return (float(t), None, None) if number.match(t) else (None, t, None)

    texts = st.text(alphabet="0123456789.-+eE ,x½", max_size=9)
    decs = st.one_of(st.none(), st.sampled_from(["INF", "inf", "", "x"]), st.integers(-12, 12).map(str),
                     st.integers(0, 12).map(lambda i: f"+{i}"))

    @settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(st.lists(st.tuples(texts, decs), min_size=1, max_size=40))
    def check(pairs):
        df = spark.createDataFrame([(i, t, d) for i, (t, d) in enumerate(pairs)], "i int, t string, d string")
        num, txt, err = typed_value(F.col("t"), F.col("d"))
        got = {r.i: (r.num, r.txt, r.err) for r in df.select("i", num.alias("num"), txt.alias("txt"), err.alias("err")).collect()}
        for i, (t, d) in enumerate(pairs):
            want = rule(t, d)
            g = got[i]
            assert (g[1], g[2]) == (want[1], want[2]), (t, d)
            assert (g[0] is None) == (want[0] is None), (t, d)
            if want[0] is not None:
                assert g[0] == pytest.approx(want[0], rel=1e-12), (t, d)

    check()
