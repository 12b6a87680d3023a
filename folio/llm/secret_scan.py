"""Find credentials in texts, also those whose parts only give themselves away together.

Some parts are telling on their own: a value assigned to ``password`` or
``token``, an access key, a long hexadecimal string. Others are weak: a user
name, an unlabelled random string or a server address is harmless alone and a
credential when its counterparts stand next to it. Weak parts are joined with
the identifiers, secrets and endpoints whose places lie within reach in the
same scope, a paragraph, and are reported only if such a counterpart exists.

The join is a window over each text's parts with a frame in characters, so it
never makes pairs. Everything is built from Spark's own functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.functions.text import with_computed

# The part a span can play in a credential.
IDENTIFIER, SECRET, ENDPOINT = "identifier", "secret", "endpoint"
# How far apart, in characters, the parts of one credential may start.
REACH = 300


@dataclass(frozen=True)
class Kind:
    """A kind of span: its pattern, the part it plays, and the least length of one of the pattern's groups."""

    name: str
    part: str | None
    pattern: str
    group: int = 0
    least: int = 1
    weak: bool = False

    def holds(self, match: Column) -> Column:
        value = F.regexp_extract(match, self.pattern, self.group) if self.group else match
        return F.length(value) >= self.least


_SET = r"""["']?\x20*[:=]\x20*["']?"""
KINDS = [
    Kind("assign", SECRET, rf"(?i)(password|passwd|secret|token|api_?key){_SET}([A-Za-z0-9+/_.=-]+)", group=2, least=8),
    Kind("access", IDENTIFIER, r"AKIA[A-Z0-9]+", least=16),
    # Runs of hexadecimal digits are taken whole, so asking for 32 at once finds the same spans as measuring all runs.
    Kind("hex", SECRET, r"[0-9a-f]{32,}"),
    Kind("user", IDENTIFIER, rf"(?i)\b(?:user(?:_?name)?|login|account|client_?id|key_?id){_SET}[A-Za-z0-9@_.-]{{3,}}", weak=True),
    Kind("key", SECRET, rf"(?i)\b(?:pass|pwd|passphrase|(?:aws_)?secret_(?:access_)?key|private_key|access_key){_SET}[^\s\"']{{6,}}", weak=True),
    # Forty characters of both cases and digits, the shape of many generated keys.
    Kind("random", SECRET, r"(?<![A-Za-z0-9+/=])(?=[A-Z+/]*[a-z0-9])(?=[a-z+/]*[A-Z0-9])(?=[A-Za-z+/]*[0-9])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])", weak=True),
    Kind("server", ENDPOINT, r"(?i)\b(?:https?|ftp|ssh|s3|redis|amqp|mongodb|mysql|postgres(?:ql)?)://[^\s\"'<>]+", weak=True),
]
# An empty line ends a scope.
BREAK = Kind("break", None, r"\n[\x20\t\r]*\n")


def _pieces(rank: int, kind: Kind, matches: Column, text: str) -> Column:
    """For each match its number, the characters from the match before it, its own length and whether it counts."""
    gaps = F.slice(F.split(text, kind.pattern, -1), 1, F.size(matches))
    lengths = F.zip_with(gaps, matches, lambda gap, m: F.struct(F.length(gap).alias("gap"), F.length(m).alias("size"), kind.holds(m).alias("holds")))
    numbered = F.transform(lengths, lambda x, i: F.struct(F.lit(rank).alias("rank"), i.alias("i"), x["gap"], x["size"], x["holds"]))
    return F.when(F.size(matches) > 0, numbered).otherwise(F.array().cast("array<struct<rank:int,i:int,gap:int,size:int,holds:boolean>>"))


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return ``row``, ``key``, ``kind``, ``start`` and ``end``: a row per finding, and one without kind per other text.

    Places count code points, and ``end`` is the first one after the span.
    ``row`` is a number of the input row, so repeated and null keys stay apart;
    ``docs`` must come from files, whose rows keep their order if a task is run
    again. Matches of one kind don't overlap. A weak identifier needs a
    secret within reach, a weak secret an identifier or an endpoint, and an
    endpoint both; a weak part inside a stronger span is not reported twice.
    Null texts are empty.
    """
    kinds = [*KINDS, BREAK]
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text")
    )
    rows = with_computed(rows, "found", F.array(*(F.regexp_extract_all("text", F.lit(k.pattern), 0) for k in KINDS)))
    weak = [F.size(F.col("found")[n]) for n, k in enumerate(KINDS) if k.weak]
    breaks = F.when(sum(weak) > 0, F.regexp_extract_all("text", F.lit(BREAK.pattern), 0)).otherwise(F.array().cast("array<string>"))
    rows = with_computed(rows, "breaks", breaks)
    pieces = [_pieces(n, k, F.col("found")[n], "text") for n, k in enumerate(KINDS)]
    rows = rows.select("row", "key", F.explode_outer(F.concat(*pieces, _pieces(len(KINDS), BREAK, F.col("breaks"), "text"))).alias("p"))

    counted = Window.partitionBy("row", "rank").orderBy("i")
    spans = rows.repartition("row").select("row", "key", "p.*").withColumn("end", F.sum(F.col("gap") + F.col("size")).over(counted))
    part = F.element_at(F.array(*(F.lit(k.part) for k in kinds)), F.col("rank") + 1)
    is_weak = F.element_at(F.array(*(F.lit(k.weak) for k in kinds)), F.col("rank") + 1)
    spans = spans.select(
        "row", "key", "rank", (F.col("end") - F.col("size")).alias("start"), "end", is_weak.alias("weak"), F.when(F.col("holds"), part).alias("part")
    )
    earlier = Window.partitionBy("row").orderBy("start", "rank").rowsBetween(Window.unboundedPreceding, -1)
    strong_end = F.max(F.when(~F.col("weak") & F.col("part").isNotNull(), F.col("end"))).over(earlier)
    spans = spans.select(
        "*",
        F.coalesce(F.col("weak") & (strong_end > F.col("start")), F.lit(False)).alias("inside"),
        F.count(F.when(F.col("rank") == len(KINDS), 1)).over(earlier).alias("scope"),
    )
    # A part inside a stronger span is that span's own and no counterpart to it.
    spans = spans.withColumn("part", F.when(~F.col("inside"), F.col("part")))
    reach = Window.partitionBy("row", "scope").orderBy("start").rangeBetween(-REACH, REACH)
    near = {p: F.count(F.when(F.col("part") == p, 1)).over(reach) > 0 for p in (IDENTIFIER, SECRET, ENDPOINT)}
    spans = spans.select("*", *(c.alias(p) for p, c in near.items()))
    joined = (
        F.when(F.col("part") == IDENTIFIER, F.col(SECRET))
        .when(F.col("part") == SECRET, F.col(IDENTIFIER) | F.col(ENDPOINT))
        .when(F.col("part") == ENDPOINT, F.col(IDENTIFIER) & F.col(SECRET))
    )
    name = F.element_at(F.array(*(F.lit(k.name) for k in kinds)), F.col("rank") + 1)
    kind = F.when(F.col("part").isNotNull() & (~F.col("weak") | joined), name)
    return spans.select("row", F.col("key").alias(key), kind.alias("kind"), "rank", "start", "end")


def secret_report(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """A row per text: counts of the kinds telling on their own, a digest of their spans, and all ``spans`` as text.

    A span reads ``kind:start:end``; spans are in order of their start, then in that of the kinds.
    """
    strong = [k.name for k in KINDS if not k.weak]
    span = F.concat_ws(":", "kind", "start", "end")
    entry = F.struct("start", "rank", span.alias("span"), F.col("kind").isin(strong).alias("strong"))
    texts = found.groupBy("row", key).agg(
        *(F.count(F.when(F.col("kind") == k, 1)).alias(f"n_{k}") for k in strong),
        F.array_sort(F.collect_list(F.when(F.col("kind").isNotNull(), entry))).alias("spans"),
    )
    own = F.transform(F.filter("spans", lambda s: s["strong"]), lambda s: s["span"])
    return texts.select(
        key,
        *(f"n_{k}" for k in strong),
        F.sha2(F.array_join(own, ","), 256).alias("base_sha256"),
        F.array_join(F.transform("spans", lambda s: s["span"]), ",").alias("spans"),
    )
