"""Finding personal data by bootstrapping from seeds (Agichtein and Gravano, 2000), in plain SQL.

Strict formats give the seeds. The words around a seed are lexical patterns, and other
tokens that look like identifiers are candidates. Patterns and distinct values form a bipartite
graph. A pattern is trusted if most of its values are known to be of one kind, the other values
of a trusted pattern become known in turn, and they lend support to further patterns.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sunledger.llm.corpus import row_key, select_texts
from sunledger.llm.expressions import bind_once
from sunledger.operators.skew import salted_join
from sunledger.sources.workspace import Materializer, scoped_materializer, materialize

# The seed formats. Look-behinds and possessive repeats change no match; they keep the time
# linear and the stack flat on long runs of letters or digits.
SEED_REGEXES = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9]){12,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "secret": r"""(?<=["'])[\w+/=-]{20,}+(?=["'])""",
}
KINDS = tuple(SEED_REGEXES)
# The kinds that a format decides. A secret is only likely, by how random it looks.
EXACT_KINDS = ("email", "ip", "card", "phone")

# Six or more characters: groups of digits, or a token that holds a digit or an at sign.
CANDIDATE_REGEX = (
    r"(?<![\w.%+@/-])(?:\(?[0-9][ ().0-9-]{4,}[0-9](?![.%+/-]?[\w@])"
    r"|(?=[A-Za-z_.%+/-]*+[0-9@])[\w.%+@/-]{5,}[A-Za-z0-9])"
)

_CANDIDATE_KIND = "candidate"
_CONTEXT_CHARS = 48
# Bits per character. Most random keys have more; the others are left to the learned patterns.
_MIN_SECRET_ENTROPY = 3.5
# A pattern's confidence is the lower end of a one-sided 95% interval for its precision.
_Z_SCORE = 1.645
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def find_personal_data(
    docs: DataFrame, min_confidence: float = 0.5, iterations: int = 3
) -> DataFrame:
    """Per row, `doc_id` and its `spans`, ordered by kind as in `KINDS` and then by start.

    A span has a `kind`, a `start` and an exclusive `end` in code points, whether it is a `seed`,
    and a `confidence`. Seeds are the leftmost non-overlapping matches of each format that pass
    its check; seeds of different kinds may overlap. Discovered spans overlap no other. They lie
    at most `iterations` patterns away from a seed, which keeps the meaning from drifting.

    Null and empty texts have no spans, and long texts are searched whole. Values count once,
    so repeated rows add no evidence; they get equal spans. Ids may be null or repeated. Of
    equally confident kinds the last in the alphabet wins. An empty table gives no rows.
    """
    keyed = select_texts(docs).select("doc_id", row_key())
    found = keyed.join(
        _find_spans_by_row(docs, min_confidence, iterations), "row_key", "left"
    )
    spans = F.transform(F.sort_array("spans"), lambda span: span.dropFields("rank"))
    return found.select("doc_id", F.coalesce(spans, F.array()).alias("spans"))


def redact_personal_data(
    docs: DataFrame, min_confidence: float = 0.5, iterations: int = 3
) -> DataFrame:
    """`docs` with each span of `find_personal_data` replaced by its kind, such as `<EMAIL>`.

    Overlapping spans go together, under the first one's kind. Texts without spans, null ones
    included, and all other columns stay as they are.
    """
    whole = select_texts(
        docs.select("doc_id", "text", F.struct("*").alias("row")), ["row"]
    )
    found = whole.select(row_key(), "row").join(
        _find_spans_by_row(docs, min_confidence, iterations), "row_key", "left"
    )

    def redacted(wide: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            cut = wide.substr(start * 4 + 1, (end - start) * 4)
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), cut), "UTF-32")

        def up_to(gap: Column) -> Column:
            return F.concat(
                between(gap.start, gap.end), F.lit("<"), F.upper(gap.kind), F.lit(">")
            )

        rest = between(F.array_max("spans.end"), F.length("row.text"))
        return F.concat(
            F.array_join(F.transform(F.sort_array("gaps"), up_to), ""), rest
        )

    # In UTF-32 a code point is found in constant time, however long the text.
    text = F.when(
        F.isnotnull("spans"), bind_once(F.encode("row.text", "UTF-32"), redacted)
    )
    changed = F.col("row").withField("text", F.coalesce(text, "row.text"))
    return found.select(changed.alias("row")).select("row.*")


def _find_spans_by_row(
    docs: DataFrame, min_confidence: float, iterations: int
) -> DataFrame:
    """Per `row_key` with any: its `spans`, and the `gaps` of harmless text that precede them."""
    with scoped_materializer() as store:
        mentions = store(_extract_mentions(docs))
        known = _bootstrap_entities(mentions, min_confidence, iterations, store)
        places = ["row_key", "start", "end", "seed"]
        seeds = mentions.filter("seed").select(
            *places, "kind", F.lit(1.0).alias("confidence")
        )
        candidates = mentions.filter("NOT seed").select(*places, "value")
        discovered = salted_join(candidates, known, ["value"])

        rank = F.array_position(F.lit(list(KINDS)), F.col("kind")).alias("rank")
        span = F.struct(rank, "kind", "start", "end", "seed", "confidence")
        gap = F.struct(
            F.col("covered").alias("start"), F.col("start").alias("end"), "kind"
        )
        return materialize(
            seeds.unionByName(discovered.drop("value"))
            .withColumn(
                "covered",
                F.coalesce(
                    F.max("end").over(_preceding_rows_window("start")), F.lit(0)
                ),
            )
            .groupBy("row_key")
            .agg(
                F.collect_list(span).alias("spans"),
                F.collect_list(F.when(F.col("covered") <= F.col("start"), gap)).alias(
                    "gaps"
                ),
            )
        )


def _preceding_rows_window(order: Column | str) -> WindowSpec:
    return (
        Window.partitionBy("row_key")
        .orderBy(order, F.desc("seed"), "kind")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Every seed, and every candidate that overlaps none, with its place and its patterns."""
    formats = SEED_REGEXES | {_CANDIDATE_KIND: CANDIDATE_REGEX}
    matches = F.concat(
        *(_extract_matches(kind, pattern) for kind, pattern in formats.items())
    )
    in_order = Window.partitionBy("row_key", "kind").orderBy("index")
    placed = (
        select_texts(docs)
        .filter(F.col("text").rlike("[0-9@]"))
        .select(row_key(), matches.alias("matches"))
        .select("row_key", F.inline("matches"))
        .distinct()
        .repartition("row_key")
        .withColumn(
            "end",
            F.sum(F.col("skipped") + F.length("value")).over(in_order).cast("int"),
        )
        .withColumn("start", F.col("end") - F.length("value"))
        .withColumn("seed", F.col("kind") != _CANDIDATE_KIND)
        .filter(_is_valid_match(F.col("kind"), F.col("value")))
    )
    seed = F.col("seed")
    from_left = F.max(F.when(seed, F.col("end"))).over(
        _preceding_rows_window("start")
    ) > F.col("start")
    from_right = F.min(F.when(seed, F.col("start"))).over(
        _preceding_rows_window(F.desc("start"))
    ) < F.col("end")
    return (
        placed.withColumn("overlaps", F.coalesce(from_left | from_right, F.lit(False)))
        .filter("seed OR NOT overlaps")
        .select(
            "row_key",
            "kind",
            "start",
            "end",
            "seed",
            "value",
            _context_patterns().alias("patterns"),
        )
    )


def _extract_matches(kind: str, pattern: str) -> Column:
    """A format's matches in `text`, each with the characters skipped since the one before."""

    def with_contexts(gaps: Column) -> Column:
        return F.transform(
            F.regexp_extract_all("text", F.lit(pattern), 0),
            lambda value, index: F.struct(
                F.lit(kind).alias("kind"),
                index.alias("index"),
                F.length(gaps[index]).alias("skipped"),
                value.alias("value"),
                F.substring(gaps[index], -_CONTEXT_CHARS, _CONTEXT_CHARS).alias(
                    "before"
                ),
                F.substring(gaps[index + 1], 1, _CONTEXT_CHARS).alias("after"),
            ),
        )

    return bind_once(
        F.split("text", pattern),
        lambda gaps: F.when(F.size(gaps) > 1, with_contexts(gaps)).otherwise(F.array()),
    )


def _is_valid_match(kind: Column, value: Column) -> Column:
    digits = F.regexp_extract_all(value, F.lit("[0-9]"), 0)

    def luhn_term(digit: Column, from_right: Column) -> Column:
        weighted = digit.cast("int") * (from_right % 2 + 1)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    luhn_sum = F.aggregate(
        F.transform(F.reverse(digits), luhn_term), F.lit(0), lambda a, b: a + b
    )
    parts_fit = F.forall(
        F.split(value, r"\."), lambda part: part.try_cast("double") <= 255
    )
    return (
        F.when(kind == "ip", parts_fit)
        .when(kind == "card", F.size(digits).between(13, 19) & (luhn_sum % 10 == 0))
        .when(kind == "phone", F.size(digits).between(9, 15))
        .when(kind == "secret", _looks_random(value))
        .otherwise(True)
    )


def _looks_random(value: Column) -> Column:
    """Whether letters and digits keep alternating, and all characters are about equally common."""

    def bits(char: Column) -> Column:
        share = 1 - F.length(F.replace(value, char)) / F.length(value)
        return -share * F.log2(share)

    alphabet = F.array_distinct(F.split(value, ""))
    entropy = F.aggregate(alphabet, F.lit(0.0), lambda total, char: total + bits(char))
    return (F.regexp_count(value, F.lit("[0-9][A-Za-z]")) >= 3) & (
        entropy >= _MIN_SECRET_ENTROPY
    )


def _context_patterns() -> Column:
    """The word before a mention, the two before, the two after, and one on either side."""
    before, after = (
        F.regexp_replace(F.regexp_replace(F.lower(side), "[0-9]+", "0"), r"\s+", " ")
        for side in ("before", "after")
    )

    def words(side: Column, count: int) -> Column:
        return F.regexp_substr(side, F.lit(rf"^(?:\PL*+\pL++){{{count}}}"))

    slot = F.lit("\t")
    left, two_left = (F.reverse(words(F.reverse(before), count)) for count in (1, 2))
    return F.array_compact(
        F.array(
            F.concat(left, slot),
            F.concat(two_left, slot),
            F.concat(left, slot, words(after, 1)),
            F.concat(slot, words(after, 2)),
        )
    )


def _bootstrap_entities(
    mentions: DataFrame, min_confidence: float, iterations: int, store: Materializer
) -> DataFrame:
    """The `kind` and `confidence` of every `value` that is a seed or that patterns lead to."""
    edges = store(
        mentions.select("value", F.explode("patterns").alias("pattern")).distinct()
    )
    per_pattern = store(edges.groupBy("pattern").count())
    seeds = mentions.filter("seed").select(
        "value", "kind", F.lit(1.0).alias("confidence")
    )
    known = store(_select_most_confident(seeds))
    for _ in range(iterations):
        trusted = (
            salted_join(edges, known, ["value"])
            .groupBy("pattern", "kind")
            .agg(
                F.sum(F.col("confidence").cast("decimal(12, 9)"))
                .cast("double")
                .alias("support")
            )
            .join(per_pattern, "pattern")
            .select(
                "pattern",
                "kind",
                _wilson_lower_bound("support", "count").alias("confidence"),
            )
            .filter(F.col("confidence") >= min_confidence)
        )
        reached = salted_join(edges, trusted, ["pattern"], counts=per_pattern).drop(
            "pattern"
        )
        earlier = known
        known = store(_select_most_confident(known.unionByName(reached)))
        if known.count() == earlier.count():
            break
    return known


def _select_most_confident(claims: DataFrame) -> DataFrame:
    best = F.max(F.struct("confidence", "kind")).alias("best")
    return (
        claims.groupBy("value")
        .agg(best)
        .select("value", "best.kind", "best.confidence")
    )


def _wilson_lower_bound(successes: str, trials: str) -> Column:
    hits, n = F.col(successes), F.col(trials)
    return (
        hits
        + _Z_SCORE**2 / 2
        - _Z_SCORE * F.sqrt(hits * (n - hits) / n + _Z_SCORE**2 / 4)
    ) / (n + _Z_SCORE**2)
