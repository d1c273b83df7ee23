"""Find and redact personal data: strict patterns, and candidates judged by boosted trees.

Strict patterns with checks (digit counts, check digits, number ranges) always count. On top
of them, generous patterns propose further candidates, such as spelled-out addresses or a
card number that runs into the next one. Gradient-boosted trees judge those by format and
context. The trees learn from all documents: candidates that overlap a strict find are
right, those that fail the checks are wrong, and the others are left out. Their threshold is
calibrated on a quarter of the documents, which they didn't learn from. Candidates that look alike
are counted first, so the trees see each kind once, with its weight. Everything is built from DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

#: Strict patterns. Each can only start where a longer match can't, so long runs take linear time.
STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Generous patterns for the candidates.
GENEROUS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?:@|\x20?[(\[]at[)\]]\x20?)"
             r"[A-Za-z0-9-]++(?:(?:\.|\x20?[(\[]dot[)\]]\x20?)[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9.])[0-9]{1,3}(?:\[?\.\]?[0-9]{1,3}){3}(?![0-9])",
    "card": r"(?<![0-9])[0-9]{4}(?:[\x20.-]?[0-9]{4}){3}(?![0-9])",
    "phone": r"(?<![0-9])(?:\+?[0-9]{1,3}[\x20.-]?)?(?:\([0-9]{3}\)|[0-9]{3})[\x20.-]?[0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
}
#: Only texts with one of these can hold personal data.
_ANY = r"[0-9@]|[(\[]at[)\]]"
_CUES = r"(?i)\b(?:phone|tel|call|fax|card|visa|mail|contact|address|ip|host)\b"

#: Share of right ones wanted among the candidates that pass.
PRECISION = 0.98
#: Long texts are searched in pieces of at least so many characters, so that the work grows with the text's length.
#: A piece ends at a character that no pattern can hold, or at a space between letters, which none can cross.
PIECE_LENGTH = 2048
_PIECE = (rf"(?s).{{{PIECE_LENGTH}}}.*?(?:[^A-Za-z0-9._%+@\x20()\[\]-]|(?<=[A-Za-z])\x20(?=[A-Za-z]))|.+")

FEATURES = ("kind", "length", "digits", "groups", "check_digit", "largest", "dots", "letter_before", "letter_after", "cue")


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _check_digit_fits(text: Column) -> Column:
    """The Luhn check over the digits of a number."""
    digits = _digits(text)

    def add(total: Column, i: Column) -> Column:
        d = F.substring(digits, -i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + F.when(d > 9, d - 9).otherwise(d)
    return F.when(F.length(digits) == 0, False).otherwise(
        F.aggregate(F.sequence(F.lit(1), F.greatest(F.length(digits), F.lit(1))), F.lit(0), add) % 10 == 0)


def _largest_number(text: Column) -> Column:
    """The largest number in a text, 1000 for any longer than three digits."""
    return F.array_max(F.transform(F.regexp_extract_all(text, F.lit("[0-9]+"), F.lit(0)), lambda p: F.when(
        F.length(F.regexp_replace(p, "^0+", "")) > 3, 1000).otherwise(F.right(p, F.lit(3)).cast("int"))))


CHECKS: dict[str, Callable[[Column], Column]] = {
    "email": lambda m: F.lit(True),
    "ip": lambda m: _largest_number(m) <= 255,
    "card": lambda m: F.length(_digits(m)).between(14, 19) & _check_digit_fits(m),
    "phone": lambda m: F.length(_digits(m)).between(10, 15),
}


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """All matches as structs of start, order (of the kind), end and match; positions in characters."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("match"))
    none = F.array().cast("array<struct<start:int,order:int,end:int,match:string>>")

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("order"), end.alias("end"),
                        piece["match"].alias("match"))
        return F.struct(end.alias("at"), F.when(piece["match"].isNull(), state["spans"]).otherwise(
            F.array_append(state["spans"], span)).alias("spans"))
    walked = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("spans")), step)
    return F.when(text.rlike(_ANY), walked["spans"]).otherwise(none)


def _overlap(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def _place(s: Column) -> Column:
    return F.struct(s["start"], s["order"], s["end"])


def _checked(text: Column, kind: str) -> Column:
    return F.filter(_matches(text, kind, STRICT[kind]), lambda s: CHECKS[kind](s["match"]))


def _strict(text: Column) -> Column:
    return F.array_sort(F.concat(*[_checked(text, kind) for kind in KINDS]))


def _pieces(text: Column) -> Column:
    """A text's pieces as structs of ``at`` (characters before it), ``before`` (the last 24 of those) and ``text``."""
    none = F.array().cast("array<struct<at:int,before:string,text:string>>")

    def step(state: Column, piece: Column) -> Column:
        new = F.struct(state["at"].alias("at"), state["before"].alias("before"), piece.alias("text"))
        return F.struct((state["at"] + F.length(piece)).alias("at"), F.right(piece, F.lit(24)).alias("before"),
                        F.array_append(state["pieces"], new).alias("pieces"))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("before"), none.alias("pieces"))
    return F.aggregate(F.regexp_extract_all(text, F.lit(_PIECE), F.lit(0)), start, step)["pieces"]


def _candidates(piece: Column) -> Column:
    """What the generous patterns find in a piece, with the features that the trees look at."""
    text = piece["text"]

    def describe(s: Column) -> Column:
        m = s["match"]
        near = F.substring(text, F.greatest(s["start"] - 23, F.lit(1)), F.least(s["start"], F.lit(24)))
        before = F.right(F.concat(piece["before"], near), F.lit(24))
        after = F.substring(text, s["end"] + 1, F.lit(1))
        values = [s["order"], s["end"] - s["start"], F.length(_digits(m)), F.regexp_count(m, F.lit("[0-9]+")),
                  _check_digit_fits(m).cast("int"), F.coalesce(_largest_number(m), F.lit(0)), F.regexp_count(m, F.lit(r"\.|dot")),
                  before.rlike("[A-Za-z0-9]$").cast("int"), after.rlike("[A-Za-z0-9]").cast("int"), before.rlike(_CUES).cast("int")]
        passes = F.lit(False)
        for order, kind in enumerate(KINDS):
            passes = F.when(s["order"] == order, CHECKS[kind](m)).otherwise(passes)
        return F.struct(s["start"], s["order"], s["end"], passes.alias("passes"),
                        F.array(*[v.cast("double") for v in values]).alias("features"))
    return F.transform(F.array_sort(F.concat(*[_matches(text, k, GENEROUS[k]) for k in KINDS])), describe)


def _tree_margin(description: str) -> Callable[[Column], Column]:
    """The model's weighted sum of trees, as an expression over an array of features."""
    lines = [line.strip() for line in description.splitlines()[1:] if line.strip()]

    def node(features: Column) -> Column:
        line = lines[position[0]]
        position[0] += 1
        if line.startswith("Predict:"):
            return F.lit(float(line.split(":")[1]))
        _, feature, _, limit = line.removeprefix("If (").removesuffix(")").split(" ")
        low = node(features)
        position[0] += 1
        return F.when(features[int(feature)] <= float(limit), low).otherwise(node(features))

    def margin(features: Column) -> Column:
        position[0], total = 0, F.lit(0.0)
        while position[0] < len(lines):
            weight = float(lines[position[0]].split("weight ")[1].removesuffix("):"))
            position[0] += 1
            total = total + node(features) * weight
        return total
    position = [0]
    return margin


def train(documents: DataFrame) -> tuple[Callable[[Column], Column], float] | None:
    """Boosted trees and their threshold, from all ``documents``; None if there is nothing to learn.

    The threshold is the lowest margin above which at least PRECISION of the calibration
    candidates are right.
    """
    text = F.col("text")
    # What stands beside explode() in one select is computed again for every row that comes out, so it has its own.
    texts = documents.filter(text.rlike(_ANY)).select(
        (F.pmod(F.xxhash64("text", F.lit(1)), F.lit(4)) == 0).alias("calibrate"), _pieces(text).alias("pieces"))
    pieces = texts.select("calibrate", F.explode("pieces").alias("piece")).select(
        "calibrate", _strict(F.col("piece.text")).alias("strict"), _candidates(F.col("piece")).alias("candidates"))
    found = pieces.select("calibrate", "strict", F.explode("candidates").alias("c"))
    right = F.exists("strict", lambda s: (s["order"] == F.col("c.order")) & _overlap(s, F.col("c")))
    label = F.when(right, 1.0).when(~F.col("c.passes"), 0.0)
    rows = found.select("calibrate", label.alias("label"),
                        *[F.col("c.features")[i].alias(name) for i, name in enumerate(FEATURES)]).filter("label is not null")
    rows = rows.groupBy("calibrate", "label", *FEATURES).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows).persist()
    try:
        seen = {(r[0], r[1]) for r in rows.select("calibrate", "label").distinct().collect()}
        if not seen >= {(False, 0.0), (False, 1.0), (True, 1.0)}:
            return None
        model = GBTClassifier(maxIter=8, maxDepth=3, seed=1, maxBins=16, weightCol="weight").fit(rows.filter("not calibrate"))
        margin = _tree_margin(model.toDebugString)
        values = F.array(*[F.col(name) for name in FEATURES])
        judged = (rows.filter("calibrate").groupBy(margin(values).alias("margin"))
                  .agg(F.sum("weight").alias("n"), F.sum(F.col("weight") * F.col("label")).alias("right")).collect())
    finally:
        rows.unpersist()
    threshold, number, good = float("inf"), 0.0, 0.0
    for value, n, right in sorted(judged, reverse=True):
        number, good = number + n, good + right
        if good >= PRECISION * number:
            threshold = value
    return margin, threshold


_SPANS = "array<struct<start:int,order:int,end:int>>"


def _searched(documents: DataFrame, name: str) -> DataFrame:
    """``documents`` and a column of their texts' pieces, each with its ``base`` and ``all`` spans, counted from its start.

    A text without any sign of personal data is one piece.
    """
    learnt = train(documents.select("text"))
    text = F.coalesce(F.col("text"), F.lit(""))

    def strict(piece: Column) -> Column:
        return F.struct(piece["at"].alias("at"), piece["before"].alias("before"), piece["text"].alias("text"),
                        F.transform(_strict(piece["text"]), _place).cast(_SPANS).alias("base"))

    def judge(piece: Column) -> Column:
        spans = piece["base"]
        if learnt is not None:
            margin, threshold = learnt

            def add(spans: Column, c: Column) -> Column:
                new = (margin(c["features"]) >= threshold) & ~F.exists(spans, lambda s: _overlap(s, c))
                return F.when(new, F.array_append(spans, _place(c))).otherwise(spans)
            spans = F.array_sort(F.aggregate(_candidates(piece), spans, add))
        return F.struct(piece["at"].alias("at"), piece["text"].alias("text"), piece["base"].alias("base"), spans.alias("all"))
    empty = F.array().cast(_SPANS)
    whole = F.array(F.struct(F.lit(0).alias("at"), text.alias("text"), empty.alias("base"), empty.alias("all")))
    pieces = F.transform(F.transform(_pieces(text), strict), judge)
    return documents.withColumn(name, F.when(text.rlike(_ANY), pieces).otherwise(whole))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """All columns of ``documents`` and two arrays of (start, order, end): ``base_spans`` and ``all_spans``.

    ``order`` is the kind's place in KINDS. Positions count characters of ``text``, ends are
    exclusive, and spans are sorted by start, then kind. ``base_spans`` holds the strict finds, which may
    overlap between kinds; ``all_spans`` adds judged candidates that overlap neither those nor
    one another. A null text has none. Repeated rows stay as they are, and an empty table gives
    none. Columns of ``documents`` with the names of the two arrays are replaced.
    """
    def placed(spans: str) -> Column:
        return F.flatten(F.transform("_pieces", lambda p: F.transform(p[spans], lambda s: F.struct(
            (s["start"] + p["at"]).alias("start"), s["order"].alias("order"), (s["end"] + p["at"]).alias("end")))))
    found = _searched(documents, "_pieces")
    return found.withColumns({"base_spans": placed("base"), "all_spans": placed("all")}).drop("_pieces")


def _listed(spans: str) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["order"]], s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of ``documents``: strict finds by kind, a digest of their places, and all spans."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    orders = F.transform("base_spans", lambda s: s["order"])
    counts = [(F.size(orders) - F.size(F.array_remove(orders, i))).cast("long").alias(f"n_{kind}")
              for i, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(_listed("base_spans"), 256).alias("base_sha256"),
                        _listed("all_spans").alias("spans"))


def redact(documents: DataFrame) -> DataFrame:
    """``documents`` with every span replaced by its kind in brackets, and ``n_chars`` counted anew.

    Where spans overlap, the first one's name stands for all. A null text stays null, and all
    other columns stay as they are, whatever their names.
    """
    labels = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])

    def clean(piece: Column) -> Column:
        text = piece["text"]

        def cut(state: Column, s: Column) -> Column:
            gap = F.substring(text, state["at"] + 1, s["start"] - state["at"])
            added = F.when(s["start"] >= state["at"], F.concat(state["out"], gap, labels[s["order"]])).otherwise(state["out"])
            return F.struct(added.alias("out"), F.greatest(state["at"], s["end"]).alias("at"))

        def finish(state: Column) -> Column:
            return F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text)))
        return F.aggregate(piece["all"], F.struct(F.lit("").alias("out"), F.lit(0).alias("at")), cut, finish)
    found = _searched(documents.select(F.struct("*").alias("document"), "text"), "pieces")
    changed = F.exists("pieces", lambda p: F.size(p["all"]) > 0)
    found = found.select("document", F.when(changed, F.array_join(F.transform("pieces", clean), "")).alias("clean"))
    new = {"text": F.coalesce("clean", "document.text"),
           "n_chars": F.coalesce(F.length("clean").cast("long"), F.col("document.n_chars"))}
    return found.select(*[new.get(c, F.col("document")[c]).alias(c) for c in documents.columns])
