"""Search for credentials, judged by who holds them across the corpus.

A key that stands in texts of many owners is an example from some manual; one
that a single owner holds looks live. Spans are found with SQL expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.common import column, stored

# Kind -> (pattern, group holding the value, least length of the value).
# Maximal runs are asked for by their least length; an assignment is matched
# first and measured after, as a short one still takes up its place in the text.
KINDS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
# Long mixed strings that no fixed kind covers; only their ownership can tell.
LOOSE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{20,}"


def _spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Array of (kind, start, stop, value) of all matches in a text, in code points.

    Splitting at the pattern gives the gaps between the matches, so running sums
    of both lengths give the positions.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        found.alias("match"),
        value.alias("value"),
    )
    row = F.struct(
        F.lit(kind).alias("kind"), F.lit(0).alias("start"), F.lit(0).alias("stop"), F.lit(0).cast("long").alias("value")
    )

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        stop = start + F.length(part["match"])
        span = F.struct(
            F.lit(kind).alias("kind"),
            start.alias("start"),
            stop.alias("stop"),
            F.xxhash64(part["value"]).alias("value"),
        )
        keep = F.length(part["value"]) >= least
        return F.struct(
            F.coalesce(stop, start).alias("at"),
            F.when(keep, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"),
        )

    none = F.filter(F.array(row), lambda x: F.lit(False))
    zero = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(parts, zero, step, lambda s: s["spans"])).otherwise(none)


def find_credentials(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", owner: str = "source") -> DataFrame:
    """One row per document: doc_id and ``spans``, sorted by start, then kind.

    A span has kind, start and stop (code points, stop exclusive) and verdict:
    ``live`` when all documents holding the value have one owner, however many they
    are, else ``example``. Spans of kind ``loose`` are left out where a span of
    another kind covers them. An assignment's value is what is assigned. A null or
    empty text has no spans; documents without an owner count as one owner of their
    own.
    """
    body = column(docs, text)
    kinds = [*KINDS.items(), ("loose", (LOOSE, 0, 20))]
    spans = F.concat(*[_spans(body, kind, *rule) for kind, rule in kinds])
    found = stored(
        docs.select(
            column(docs, doc_id).alias("doc_id"),
            F.coalesce(column(docs, owner).cast("string"), F.lit("")).alias("owner"),
            F.when(body.isNotNull(), spans).alias("spans"),
        ),
        "credentials",
    )
    held = found.where(F.size("spans") > 0)
    values = (
        held.select("owner", F.explode(F.array_distinct(F.transform("spans", lambda s: s["value"]))).alias("value"))
        .distinct()
        .groupBy("value")
        .agg((F.count("*") == 1).alias("live"))
    )
    order = F.array(*[F.lit(kind) for kind, _ in kinds])
    judged = (
        held.select("doc_id", F.explode("spans").alias("span"))
        .select("doc_id", "span", F.col("span.value").alias("value"))
        .join(stored(values, "credential-owners"), "value")
        .groupBy("doc_id")
        .agg(
            F.array_sort(
                F.collect_set(
                    F.struct(
                        F.col("span.start").alias("start"),
                        F.array_position(order, F.col("span.kind")).alias("rank"),
                        F.col("span.stop").alias("stop"),
                        F.col("span.kind").alias("kind"),
                        F.when(F.col("live"), "live").otherwise("example").alias("verdict"),
                    )
                )
            ).alias("spans")
        )
    )
    fixed = F.filter("spans", lambda s: s["kind"] != "loose")
    covered = lambda s: F.exists(fixed, lambda b: (b["start"] <= s["start"]) & (s["stop"] <= b["stop"]))
    judged = judged.select(
        "doc_id",
        F.filter("spans", lambda s: (s["kind"] != "loose") | ~covered(s)).alias("spans"),
    )
    plain = F.transform(
        "spans", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["stop"].alias("stop"), s["verdict"].alias("verdict"))
    )
    judged = judged.select("doc_id", plain.alias("spans"))
    return found.select("doc_id").join(judged, "doc_id", "left").select(
        "doc_id", F.coalesce("spans", F.array().cast(judged.schema["spans"].dataType)).alias("spans")
    )
