"""Finds credentials in texts and tells live-looking ones from widely copied examples.

A credential that stands in many repositories of many owners is documentation; one that
only its owner has may still open a door. So every candidate value is counted over the
whole corpus by distinct repositories and owners before it is judged. Everything here is
DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Kind, pattern, group that holds the credential, least characters of that group, and literals
#: of which every match holds one (none: any text may match). Matches are leftmost and do not
#: overlap within a kind; one whose credential is too short is dropped.
BASE_KINDS = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6,
     (":", "=")),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20, ("AKIA",)),
    ("hex", r"[0-9a-f]{24,}", 0, 24, ()),
]
#: Further forms, reported only where the corpus shows them to be owner-specific.
CORPUS_KINDS = [
    ("url", r"://[^\s:/@]+:([^\s:/@]+)@", 1, 6, ("://",)),
    ("prefixed", r"\b(?:ghp_|gho_|ghs_|xoxb-|xoxp-|sk_live_)[A-Za-z0-9-]{20,}", 0, 20,
     ("ghp_", "gho_", "ghs_", "xoxb-", "xoxp-", "sk_live_")),
    ("signed", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", 0, 20, ("eyJ",)),
]
MASK = "<SECRET>"
#: Columns that name a document's repository and its owner.
REPO_COLS, OWNER_COL = ("source", "lang"), "source"


def _possible(text: Column, pattern: str, literals: tuple[str, ...]) -> Column:
    """Whether a text has a match; literals, which are cheap to find, spare most texts the pattern."""
    found = [F.contains(text, F.lit(x)) for x in literals]
    return reduce(Column.__or__, found) & text.rlike(pattern) if found else text.rlike(pattern)


def _matches(text: Column, kind: str, pattern: str, group: int) -> Column:
    """All matches in order as structs: kind, number, characters since the last match, match, value."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    between = F.transform(F.split(text, pattern, -1), F.length)
    return F.transform(found, lambda match, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("i"), F.get(between, i).alias("gap"),
        F.length(match).alias("size"), F.get(values, i).alias("value")))


def content_key(text_col: str = "text") -> Column:
    """Tells apart rows that share an id; rows repeated as a whole have the same key."""
    return F.xxhash64(text_col, *REPO_COLS)


def secret_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per match: id, content, kind, start, end (code points, end exclusive), value, repo, owner.

    ``content`` is the :func:`content_key` of the document. Texts without any match, null
    and empty ones included, have no row; a document that is repeated as a whole counts once.
    """
    kinds = [*BASE_KINDS, *CORPUS_KINDS]
    text = F.col(text_col)
    least = reduce(lambda seen, k: seen.when(F.col("m.kind") == k[0], k[3]), kinds[1:],
                   F.when(F.col("m.kind") == kinds[0][0], kinds[0][3]))
    order = reduce(lambda seen, k: seen.when(F.col("m.kind") == kinds[k][0], k), range(1, len(kinds)),
                   F.when(F.col("m.kind") == kinds[0][0], 0))
    rows = (docs.filter(reduce(Column.__or__, [_possible(text, k[1], k[4]) for k in kinds]))
            .select(F.col(id_col).alias("id"), content_key(text_col).alias("content"), F.concat_ws("/", *REPO_COLS).alias("repo"),
                    F.coalesce(F.col(OWNER_COL), F.lit("")).alias("owner"),
                    F.explode(F.concat(*[_matches(text, *k[:3]) for k in kinds])).alias("m"))
            .withColumns({"kind": F.col("m.kind"), "i": F.col("m.i")}))
    text_kind = ("id", "content", "kind")
    once = rows.repartition(*text_kind).dropDuplicates([*text_kind, "i"])
    so_far = Window.partitionBy(*text_kind).orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    placed = once.withColumn("end", F.sum(F.col("m.gap") + F.col("m.size")).over(so_far))
    return (placed.filter(F.length("m.value") >= least)
            .select("id", "content", "kind", order.alias("kind_order"), (F.col("end") - F.col("m.size")).alias("start"),
                    "end", "m.value", "repo", "owner"))


def judged_candidates(candidates: DataFrame, copied_repos: int = 5, copied_owners: int = 4) -> DataFrame:
    """Add ``live``: false where the same value stands in so many repositories and owners.

    Rows are first reduced to one per value, repository and owner, so a value that a third
    of the corpus repeats costs no task more than its number of repositories.
    """
    value = F.xxhash64("value")
    places = candidates.select(value.alias("secret"), "repo", "owner").distinct()
    copied = (places.groupBy("secret").agg(F.count_distinct("repo").alias("repos"), F.count_distinct("owner").alias("owners"))
              .filter((F.col("repos") >= copied_repos) & (F.col("owners") >= copied_owners)).select("secret", F.lit(False).alias("live")))
    return (candidates.withColumn("secret", value).join(copied, "secret", "left")
            .withColumn("live", F.coalesce("live", F.lit(True))).drop("secret"))


def _with_found(docs: DataFrame, found: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents with what was found in them; a null id equals a null id."""
    keyed = docs.withColumn("__content", content_key(text_col))
    return keyed.join(found, keyed[id_col].eqNullSafe(found["id"]) & (keyed["__content"] == found["content"]), "left")


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: counts of each base kind, its spans, and how many look live or copied.

    ``spans`` lists ``kind:start:end`` by start, and ``base_sha256`` is the digest of the
    base kinds' part of it. Base spans always stay; spans of other kinds only if live.
    Every row of ``docs`` has one in the result, repeated rows and null ids included.
    """
    base = [k[0] for k in BASE_KINDS]
    found = judged_candidates(secret_candidates(docs))
    spans = F.sort_array(F.collect_list(F.struct("start", "kind_order", "end", "kind")))
    per_doc = (found.filter(F.col("live") | F.col("kind").isin(base)).groupBy("id", "content")
               .agg(spans.alias("found"), F.count_if("live").alias("n_live"), F.count_if(~F.col("live")).alias("n_copied")))
    count = lambda kind: F.coalesce(F.size(F.filter("found", lambda s: s.kind == kind)), F.lit(0)).cast("long")
    known = F.filter("found", lambda s: s.kind.isin(base))
    return (_with_found(docs.select("doc_id", "text", *REPO_COLS), per_doc)
            .withColumn("found", F.coalesce("found", F.array().cast(per_doc.schema["found"].dataType)))
            .select("doc_id", *[count(k).alias(f"n_{k}") for k in base],
                    F.sha2(_joined(known).cast("binary"), 256).alias("base_sha256"), _joined(F.col("found")).alias("spans"),
                    *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_live", "n_copied")]))


def mask_live_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Replace the value of every live-looking credential with a mask; all documents stay.

    Only values are replaced, so ``password =`` before one can still be read. Widely copied
    examples and texts without credentials are left as they are.
    """
    before = Window.partitionBy("id", "content").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    uncovered = F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0)))
    values = (judged_candidates(secret_candidates(docs, id_col, text_col)).filter("live")
              .select("id", "content", (F.col("end") - F.length("value")).alias("start"), "end")
              .select("id", "content", uncovered.alias("start"), "end").filter(F.col("start") < F.col("end"))
              .groupBy("id", "content").agg(F.sort_array(F.collect_list(F.struct("start", "end")), asc=False).alias("__spans")))
    masked = F.aggregate("__spans", F.col(text_col), lambda text, s: F.overlay(
        text, F.lit(MASK), s.start.cast("int") + 1, (s.end - s.start).cast("int")))
    return (_with_found(docs, values, id_col, text_col)
            .select(*[F.when(F.col("__spans").isNull(), docs[c]).otherwise(masked).alias(c) if c == text_col else docs[c]
                      for c in docs.columns]))
