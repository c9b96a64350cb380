"""Line-first quality rules: clean each document line by line, then judge what is left.

Every line is held against rules for navigation, boilerplate, markup debris and
missing sentence ends. Failing lines go; a document that loses too much of its text
is rejected as a whole.

All measures are expressions over the text column, so a document never leaves its
task and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.tables import read_table

#: The six ASCII white-space characters.
_BLANKS = " \t\n\x0b\f\r"
_SYMBOLS = "#*$%&|<>"
_SENTENCE_END = r"[.!?:;…。！？][\"'”’»)\]]*\s*$"
#: Notices in English, German, French and Spanish. Words that prose has too need the words around them in a notice.
_BOILERPLATE = (
    r"(?iu)\b(?:all rights reserved|alle rechte vorbehalten|tous droits réservés|todos los derechos reservados"
    r"|terms of (?:use|service) apply|(?:accept|see|read|view|our) (?:\w+ ){0,3}(?:terms of (?:use|service)|privacy policy|cookie policy)"
    r"|(?:unsere|siehe) (?:nutzungsbedingungen|datenschutzerklärung)|(?:nos|voir les) conditions d'utilisation"
    r"|notre politique de confidentialité|nuestra política de privacidad|(?:accept|we use|uses|verwenden|utilisons des|utilizamos|usamos) (?:all )?cookies"
    r"|enable javascript|click here|hier klicken|cliquez ici|haga clic aquí|subscribe to (?:our|the|this)|lorem ipsum)\b"
    r"|^\W*(?:sign (?:in|up)|log ?in|subscribe|anmelden|registrieren|se connecter|iniciar sesión|terms of (?:use|service)|privacy policy|cookie policy)(?:\W*$| (?:to|or|now|here|with|oder|ou|o)\b)"
    r"|\b(?:read more|weiterlesen|lire la suite|leer más)\W*$"
)
_NAVIGATION = r"[|»›•·>].*[|»›•·>]"
_WINDOW = 5


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _words(text: Column) -> Column:
    return F.filter(F.split(F.translate(text, _BLANKS, " " * len(_BLANKS)), " "), lambda word: word != "")


def _repeated_words(words: Column) -> Column:
    """How many words lie in a run of five words that the text holds twice or more."""
    n = F.size(words)

    def count(runs: Column) -> Column:
        # In order of the runs' hashes, equal runs are neighbours.
        placed = F.array_sort(F.transform(runs, lambda run, at: F.struct(run.alias("run"), at.alias("at"))))

        def places(order: Column) -> Column:
            same = lambda span, at: (span["run"] == F.get(order, at - 1)["run"]) | (span["run"] == F.get(order, at + 1)["run"])
            twice = F.filter(order, lambda span, at: F.coalesce(same(span, at), F.lit(False)))
            return F.sort_array(F.transform(twice, lambda span: span["at"]))

        def covered(starts: Column) -> Column:
            gaps = F.transform(starts, lambda start, at: F.least(F.coalesce(F.get(starts, at + 1) - start, F.lit(_WINDOW)), F.lit(_WINDOW)))
            return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

        repeated = _let(_let(placed, places), covered)
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), 0).otherwise(repeated)

    run = lambda at: F.xxhash64(*(F.get(words, at + place) for place in range(_WINDOW)))
    runs = F.transform(F.sequence(F.lit(0), n - _WINDOW), run)
    return F.when(n <= _WINDOW, 0).otherwise(_let(runs, count))


def measure_text(docs: DataFrame, *, text_col: str = "text", into: str = "measures") -> DataFrame:
    """Add a struct of counts over each whole text; null texts count as empty.

    ``n_words`` and ``word_chars`` count words and the characters in them,
    ``n_symbols`` markup-like characters, ``n_dup_lines`` lines equal to an earlier
    one, and ``n_repeat_words`` words in repeated runs of five. Runs are compared by
    a 64-bit hash.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, _BLANKS, "")) > 0)
    counts = _let(_words(text), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"), _repeated_words(words).cast("long").alias("n_repeat_words")
    ))
    return docs.withColumn(into, F.struct(
        counts.alias("words"),
        F.length(F.translate(text, _BLANKS, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, _SYMBOLS, ""))).cast("long").alias("n_symbols"),
        _let(lines, lambda real: F.size(real) - F.size(F.array_distinct(real))).cast("long").alias("n_dup_lines"),
    )).withColumn(into, F.struct(
        f"{into}.words.n_words", f"{into}.word_chars", f"{into}.n_symbols", f"{into}.n_dup_lines", f"{into}.words.n_repeat_words"
    ))


def _line_passes(line: Column) -> Column:
    """Whether a line reads like text. Lines of many words may end anywhere."""
    length = F.length(line)
    symbols = length - F.length(F.translate(line, _SYMBOLS, ""))
    long_enough = length - F.length(F.translate(line, " ", "")) >= 12
    return (
        (10 * symbols <= length) & ~line.rlike(_NAVIGATION) & ~((length < 200) & line.rlike(_BOILERPLATE))
        & (long_enough | line.rlike(_SENTENCE_END))
    )


def clean_lines(docs: DataFrame, *, text_col: str = "text", min_kept: float = 0.5, into: str = "cleaned") -> DataFrame:
    """Add the text without failing lines; null where less than ``min_kept`` of its characters is left.

    Blank lines always stay. Texts without any characters lose nothing; a null text
    gives null.
    """
    text = F.col(text_col)
    blank = lambda line: F.trim(line) == ""
    kept = F.array_join(F.filter(F.split(text, "\n"), lambda line: blank(line) | _line_passes(line)), "\n")
    return docs.withColumn(into, _let(kept, lambda left: F.when(F.length(left) >= min_kept * F.length(text), left)))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of every document, and whether it passes the rules."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    judged = clean_lines(measure_text(docs)).select("doc_id", "measures.*", F.col("cleaned").isNotNull().alias("clean"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("clean")).alias("kept"),
    )
