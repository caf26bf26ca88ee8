"""Line-first cleaning: rules drop lines, then a text that lost too much goes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingkit.llm.columns import bind, lines, words

SYMBOLS = "[#*$%&|<>]"
# A text is rejected when the lines that fail hold more than this share of it.
LOST_SHARE = 0.5
# Boilerplate phrases count in lines of at most so many characters.
PHRASE_LINE_CHARS = 200
# What sites say about themselves, in English, German, French and Spanish, in
# lower case.  No entry is a single word, as prose has those too.
PHRASES = (
    r"all rights reserved", r"(we|site|website) uses? cookies", r"accept (all )?cookies", r"cookie (policy|settings|preferences)",
    r"(enable|activate) javascript", r"javascript is (disabled|required)", r"subscribe to our", r"(our|free|weekly|daily) newsletter",
    r"sign (in|up) (to|for|with|now)", r"log ?in to (your|continue)", r"click here (to|for)", r"share this (article|page|post|story)",
    r"(copyright|©|\(c\)) ?(©|\(c\))? ?(19|20)[0-9][0-9]", r"lorem ipsum",
    r"alle rechte vorbehalten", r"(verwendet|verwenden|nutzt|nutzen) (wir )?cookies", r"cookies (akzeptieren|zulassen)", r"javascript aktivieren",
    r"newsletter (abonnieren|bestellen)", r"(unseren|zum) newsletter", r"jetzt (anmelden|registrieren)", r"(klicken sie hier|hier klicken)",
    r"(artikel|seite) teilen",
    r"tous droits réservés", r"(utilise|utilisons) des cookies", r"accepter (les|tous les) cookies", r"activer javascript",
    r"(abonnez|inscrivez)-vous à", r"notre (newsletter|lettre d['’]information)", r"cliquez ici", r"partager cet article",
    r"todos los derechos reservados", r"(utiliza|utilizamos|usa|usamos) cookies", r"aceptar (las |todas las )?cookies", r"(active|activar) javascript",
    r"suscr[ií]b(ete|ase) a", r"nuestro bolet[ií]n", r"(haz|haga) clic aqu[ií]", r"compartir este art[ií]culo",
)
_SITE_PHRASE = rf"(?<!\p{{L}})({'|'.join(PHRASES)})(?!\p{{L}})"


def failed_rule(line: Column) -> Column:
    """The rule that a line breaks, or null: ``navigation`` (a row of links or
    table cells), ``symbols`` (more than one character in ten is a symbol),
    ``boilerplate`` (a short line with a site phrase) or ``punctuation`` (it
    does not end like a sentence)."""
    return (F.when(F.regexp_count(line, F.lit(r"[|»›•·]|\s>\s")) >= 3, "navigation")
            .when(F.regexp_count(line, F.lit(SYMBOLS)) * 10 > F.length(line), "symbols")
            .when((F.length(line) <= PHRASE_LINE_CHARS) & F.lower(line).rlike(_SITE_PHRASE), "boilerplate")
            .when(~line.rlike(r"""[.!?…:;。！？।]["'”’»)\]]*\s*$"""), "punctuation"))


def clean_lines(docs: DataFrame, text: str = "text", lost_share: float = LOST_SHARE) -> DataFrame:
    """``docs`` with ``clean_text`` (the lines that pass every rule), ``lost``
    (share of the characters in lines with words that failed) and ``kept``.

    Blank lines are neither kept nor lost.  A null or blank text loses nothing,
    has an empty ``clean_text`` and is kept."""
    written = F.filter(lines(F.col(text)), lambda line: line.rlike(r"[^ \t\n\x0B\f\r]"))

    def judge(all_lines: Column) -> Column:
        good = F.filter(all_lines, lambda line: failed_rule(line).isNull())
        return bind(good, lambda some: F.struct(
            F.array_join(some, "\n").alias("clean_text"),
            (1 - F.length(F.array_join(some, "")) / F.greatest(F.length(F.array_join(all_lines, "")), F.lit(1)))
            .alias("share"), F.size(all_lines).alias("n")))

    return (docs.withColumn("judged", bind(written, judge))
            .withColumns({"clean_text": F.col("judged.clean_text"),
                          "lost": F.when(F.col("judged.n") == 0, 0.0).otherwise(F.col("judged.share"))})
            .withColumn("kept", F.col("lost") <= lost_share).drop("judged"))


def text_statistics(text: Column, window: int = 8) -> Column:
    """A struct of ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``
    (lines with a word that equal an earlier one) and ``n_repeat_words`` (words
    in windows of ``window`` words that the text has twice or more)."""
    written = F.filter(lines(text), lambda line: line.rlike(r"[^ \t\n\x0B\f\r]"))
    return bind(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.regexp_count(F.coalesce(text, F.lit("")), F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        bind(written, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        F.when(F.size(w) > window, bind(_windows(w, window), lambda x: F.when(
            F.size(F.array_distinct(x)) < F.size(x), _covered(x, window)).otherwise(0))).otherwise(0)
        .cast("long").alias("n_repeat_words")))


def _windows(w: Column, window: int) -> Column:
    codes = F.transform(w, lambda word: F.xxhash64(word))
    return bind(codes, lambda c: F.transform(F.sequence(F.lit(1), F.greatest(F.size(c) - window + 1, F.lit(1))),
                                             lambda i: F.xxhash64(F.slice(c, i, window))))


def _covered(hashes: Column, window: int) -> Column:
    """How many words lie in a window whose hash occurs again: equal hashes are
    neighbours once sorted, and each window adds what the next leaves free."""
    order = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated(s: Column) -> Column:
        def twin(e: Column, k: Column) -> Column:
            return F.coalesce(F.get(s, k - 1)["h"] == e["h"], F.lit(False)) | F.coalesce(F.get(s, k + 1)["h"] == e["h"], F.lit(False))
        return F.sort_array(F.transform(F.filter(s, twin), lambda e: e["i"]))

    start = F.struct(F.lit(-window).alias("last"), F.lit(0).alias("total"))
    return bind(order, lambda s: F.aggregate(
        repeated(s), start,
        lambda a, i: F.struct(i.alias("last"), (a["total"] + F.least(F.lit(window), i - a["last"])).alias("total")),
        lambda a: a["total"]))
