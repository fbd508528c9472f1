"""Credentials in texts, and weak candidates confirmed by what stands near them.

Strong patterns (assigned secrets, access key ids, long hex strings) are
reported wherever they occur. Weak ones (user names, endpoints, opaque
40-character tokens) are common in harmless text, so one is reported only when
a complementary part lies within reach: an identifier or endpoint needs a
secret near it, an opaque token needs an identifier or endpoint. The search for
partners is an interval join over buckets of text positions, in which each
bucket holds one row per role, so crowded texts do not multiply rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from thermocline.sources.session import materialize

SECRET, IDENTIFIER, ENDPOINT = "secret", "identifier", "endpoint"
#: How far apart, in characters, the starts of two parts of one credential may be.
REACH = 300


@dataclass(frozen=True)
class Kind:
    """A pattern, the role of what it finds, and the least length of a match or of its value group."""

    name: str
    pattern: str
    role: str
    weak: bool = False
    least: int = 0
    value_group: int = 0


KINDS = (
    Kind(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        SECRET,
        least=6,
        value_group=2,
    ),
    Kind("access", r"AKIA[A-Z0-9]+", IDENTIFIER, least=20),
    Kind("hex", r"[0-9a-f]{24,}", SECRET, least=24),
    Kind(
        "login",
        r"""(?i)\b(user|username|login|account|client_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9._@-]{3,}""",
        IDENTIFIER,
        weak=True,
    ),
    Kind("endpoint", r"""\b[a-z][a-z0-9+]{1,15}://[^\x20\x09-\x0D"'<>]+""", ENDPOINT, weak=True),
    Kind(
        "opaque",
        r"(?<![A-Za-z0-9+/=_-])(?=[a-z0-9+/]{0,39}[A-Z])(?=[A-Z0-9+/]{0,39}[a-z])(?=[A-Za-z+/]{0,39}[0-9])"
        r"[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-])",
        SECRET,
        weak=True,
    ),
)
#: Which roles confirm a weak part of a role.
COMPLEMENTS = {SECRET: (IDENTIFIER, ENDPOINT), IDENTIFIER: (SECRET,), ENDPOINT: (SECRET,)}

_PIECES = "array<struct<kind:int,nth:int,gap:int,length:int,value:int>>"


def _pieces(text: Column, number: int, kind: Kind) -> Column:
    """Every match of one kind as lengths: of the text before it, of itself and of its value.

    Splitting at a pattern gives the stretches between its matches, so running
    sums of both lengths are the positions.
    """
    gaps = F.split(text, kind.pattern, -1)
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))

    def piece(match: Column, nth: Column) -> Column:
        value = F.regexp_extract(match, kind.pattern, kind.value_group) if kind.value_group else match
        return F.struct(
            F.lit(number).alias("kind"),
            nth.alias("nth"),
            F.char_length(F.get(gaps, nth)).alias("gap"),
            F.char_length(match).alias("length"),
            F.char_length(value).alias("value"),
        )

    return F.when(text.rlike(kind.pattern), F.transform(matches, piece).cast(_PIECES)).otherwise(
        F.array().cast(_PIECES)
    )


def _positions(pieces: DataFrame) -> DataFrame:
    """``key``, ``kind``, ``start``, ``end`` (code points, end exclusive) of matches that are long enough."""
    so_far = W.partitionBy("key", "kind").orderBy("nth").rowsBetween(W.unboundedPreceding, 0)
    least = F.element_at(F.array(*[F.lit(kind.least) for kind in KINDS]), F.col("kind") + 1)
    return (
        pieces.select("key", F.explode("pieces").alias("piece"))
        .select("key", "piece.*")
        .dropDuplicates(["key", "kind", "nth"])
        .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(so_far))
        .where(F.col("value") >= least)
        .select("key", "kind", (F.col("end") - F.col("length")).alias("start"), "end")
    )


def _linked(spans: DataFrame, reach: int) -> DataFrame:
    """The weak spans that have a complementary part within ``reach``."""
    role = F.element_at(F.array(*[F.lit(kind.role) for kind in KINDS]), F.col("kind") + 1)
    placed = spans.withColumn("role", role).withColumn("bucket", F.floor(F.col("start") / reach))
    partners = placed.groupBy("key", "role", "bucket").agg(
        F.min("start").alias("first_start"), F.max("start").alias("last_start")
    )
    partners = partners.select(
        F.col("key").alias("partner_key"),
        F.col("role").alias("partner_role"),
        F.col("bucket").alias("partner_bucket"),
        "first_start",
        "last_start",
    )
    wanted = F.create_map(
        *[F.lit(x) if isinstance(x, str) else F.array(*map(F.lit, x)) for pair in COMPLEMENTS.items() for x in pair]
    )
    weak = (
        placed.where(F.col("kind").isin([n for n, kind in enumerate(KINDS) if kind.weak]))
        .withColumn("wanted_role", F.explode(wanted[F.col("role")]))
        .withColumn("near", F.explode(F.array(*[F.col("bucket") + shift for shift in (-1, 0, 1)])))
    )
    within_reach = (
        (F.col("key") == F.col("partner_key"))
        & (F.col("wanted_role") == F.col("partner_role"))
        & (F.col("near") == F.col("partner_bucket"))
        & (F.col("last_start") >= F.col("start") - reach)
        & (F.col("first_start") <= F.col("start") + reach)
    )
    return weak.join(partners, within_reach, "left_semi").select("key", "kind", "start", "end").distinct()


def find_credentials(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", reach: int = REACH
) -> DataFrame:
    """One row per document: ``doc_id`` and ``spans``, an array of (start, kind, end).

    ``kind`` is the position in ``KINDS``; spans are ordered by start, then kind,
    in code points with the end exclusive. Null and empty texts have none.
    Repeated rows each get the same answer, other columns are ignored, and an
    empty table gives no rows.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    pieces = documents.select(
        F.struct(F.col(id_column).alias("id"), F.xxhash64(text).alias("content")).alias("key"),
        F.concat(*[_pieces(text, n, kind) for n, kind in enumerate(KINDS)]).alias("pieces"),
    )
    pieces = materialize(pieces)
    spans = _positions(pieces)
    strong = spans.where(F.col("kind").isin([n for n, kind in enumerate(KINDS) if not kind.weak]))
    reported = (
        strong.unionByName(_linked(spans, reach))
        .groupBy("key")
        .agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end"))).alias("spans"))
    )
    none = F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>")
    return (
        pieces.select("key")
        .join(reported, "key", "left")
        .select(F.col("key.id").alias("doc_id"), F.coalesce("spans", none).alias("spans"))
    )


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(kind.name) for kind in KINDS])
    return F.array_join(
        F.transform(
            spans, lambda x: F.concat_ws(":", F.element_at(names, x["kind"] + 1), x["start"], x["end"])
        ),
        ",",
    )
