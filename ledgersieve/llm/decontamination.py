"""Detect benchmark items in documents, including copies with changed numbers, names or units.

Texts are normalized to templates that replace those values with typed placeholders. Template windows are
hash-joined, and a match counts if its substitutions are consistent. Only DataFrame functions are used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_distinct,
    desc,
    explode,
    expr,
    flatten,
    get,
    inline,
    isnotnull,
    least,
    lit,
    regexp_extract_all,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from ledgersieve.llm.documents import (
    ensure_parallelism,
    deduplicate_by_key,
    select_texts,
)
from ledgersieve.operators.skew import narrow_to_keys
from ledgersieve.sources.storage import ScratchSpace, stage
from ledgersieve.validation import require_columns

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# English number words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion""".split()
# Units of length, mass, volume, time, currency and ratio. Plurals with a trailing "s" also match.
UNIT_WORDS = """
    mm cm km millimeter centimeter meter kilometer millimetre centimetre metre kilometre inch inches foot feet yard mile
    mg kg gram kilogram ton tonne ounce oz pound lb
    ml liter litre gallon pint cup
    second minute hour day week month year mph
    $ € £ ¥ dollar cent euro yen rupee
    % percent degree""".split()
# Words that often start a sentence or question, so capitalization does not indicate a name.
SENTENCE_START_WORDS = """
    a after an and as at before but by calculate each find for from he her his how if in it its of on she so that the
    their then there they this to we what when where which who why with you""".split()

_TOKEN_PATTERN = r"\p{L}[\p{L}\p{M}]*+|\p{N}(?:[.,]?+\p{N})*+|[$€£¥%]"
_ITEM_POSITIONS_SQL = "sequence(item_at, item_at + size - 1)"


def tokenize_text(text: Column) -> Column:
    """Split text into words, numbers and unit symbols, dropping punctuation and whitespace."""
    return regexp_extract_all(text, lit(_TOKEN_PATTERN), 0)


def normalize_tokens(tokens: Column, names: bool = True) -> Column:
    """Map each token to its placeholder or lowercase form. With ``names``, other capitalized words count as names."""

    def normalize_token(token: Column, lower: Column) -> Column:
        is_digits = lower.between("0", ":")
        placeholder = when(is_digits | lower.isin(NUMBER_WORDS), NUMBER)
        placeholder = placeholder.when(
            lower.isin(UNIT_WORDS + [f"{unit}s" for unit in UNIT_WORDS]), UNIT
        )
        is_name = (
            (token != lower)
            & ~lower.isin(SENTENCE_START_WORDS)
            & token.rlike(r"^\p{Lu}\p{M}*\p{Ll}")
        )
        return (placeholder.when(is_name, NAME) if names else placeholder).otherwise(
            lower
        )

    return zip_with(
        tokens, transform(tokens, lambda token: F.lower(token)), normalize_token
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    least_tokens: int = 13,
    least_share: float = 0.8,
    crowd: int = 16,
) -> DataFrame:
    """Check each document for contamination against a benchmark with ``item_id`` and ``text`` columns.

    A document contains an item if consistent matches of ``window`` tokens cover at least ``least_tokens`` of
    the item's tokens, or a ``least_share`` fraction of them. Matching ignores case, punctuation and whitespace.
    An item shorter than a window is treated as one window. Items under half a window are too short to identify
    and are ignored, as are items without an id or text. Items are deduplicated by id. Null and empty documents
    are never flagged. See :mod:`ledgersieve.llm.documents` for other edge cases.

    Boilerplate shared by more than ``crowd`` items is prefix-filtered to limit join fan-out;
    see :func:`find_boilerplate_windows`. This does not affect the result.

    Returns ``doc_id``, ``contaminated``, the sorted ``item_ids``, their maximum ``coverage``,
    and ``reparameterised``, which indicates whether any matched item has changed values.
    """
    texts = select_texts(documents)
    with ScratchSpace(documents.sparkSession, "decontamination") as scratch:
        items = deduplicate_items(benchmark)
        index = scratch.stage(build_window_index(items, window), "index")
        boilerplate = find_boilerplate_windows(index, least_tokens, least_share, crowd)
        pairs = join_windows(
            find_candidate_windows(ensure_parallelism(texts), index),
            index,
            boilerplate,
            scratch,
        )
        matches = _compute_match_coverage(_verify_window_pairs(pairs)).filter(
            _meets_min_coverage(least_tokens, least_share)
        )
        contaminated = (
            matches.join(items.select("item", "item_ids"), "item")
            .groupBy("doc_id")
            .agg(
                sort_array(flatten(collect_list("item_ids"))).alias("item_ids"),
                F.max(col("covered") / col("item_tokens")).alias("coverage"),
                bool_or("changed").alias("changed"),
            )
        )
        contaminated = stage(contaminated)
    return texts.join(contaminated, "doc_id", "left").select(
        "doc_id",
        isnotnull("item_ids").alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("coverage", lit(0.0)).alias("coverage"),
        coalesce("changed", lit(False)).alias("reparameterised"),
    )


def _meets_min_coverage(least_tokens: int, least_share: float) -> Column:
    return (col("covered") >= least_tokens) | (
        col("covered") / col("item_tokens") >= least_share
    )


def _window_hash(size: int) -> Column:
    """Hash a template window without materializing the slice."""
    return xxhash64(*[get("template", col("at") + offset) for offset in range(size)])


def _explode_windows(templates: DataFrame, size: Column) -> DataFrame:
    last_start = F.size("template") - size
    return templates.withColumn(
        "at", explode(when(last_start >= 0, sequence(lit(0), last_start)))
    )


def deduplicate_items(benchmark: DataFrame) -> DataFrame:
    """Return one row per distinct ``tokens`` array, with its ``item_ids`` and their minimum as ``item``."""
    require_columns(benchmark, ["item_id", "text"], "the benchmark")
    return (
        deduplicate_by_key(benchmark.select("item_id", "text"), "item_id", "text")
        .groupBy(tokenize_text(col("text")).alias("tokens"))
        .agg(F.min("item_id").alias("item"), collect_list("item_id").alias("item_ids"))
    )


def build_window_index(items: DataFrame, window: int) -> DataFrame:
    """Index item windows by hash ``key``. A second template without name placeholders matches lowercased copies."""
    items = items.filter(2 * F.size("tokens") >= window).withColumn(
        "size", least(F.size("tokens"), lit(window))
    )
    variants = array_distinct(
        array(
            normalize_tokens(col("tokens")),
            normalize_tokens(col("tokens"), names=False),
        )
    )
    windows = _explode_windows(
        items.withColumn("template", explode(variants)), col("size")
    ).selectExpr(
        "item",
        "size(tokens) AS item_tokens",
        "size",
        "at AS item_at",
        "slice(template, at + 1, size) AS item_template",
        "transform(slice(tokens, at + 1, size), token -> lower(token)) AS item_values",
    )
    return windows.distinct().withColumn("key", xxhash64("item_template"))


def find_boilerplate_windows(
    index: DataFrame, least_tokens: int, least_share: float, crowd: int
) -> DataFrame:
    """Return each item's most frequent windows whose combined coverage stays below the match threshold.

    Only windows shared by more than ``crowd`` items qualify. A document containing the item must also match
    one of its other windows, so candidate generation can skip these.
    This is the prefix filter of Chaudhuri, Ganti and Kaushik (2006).
    """
    hot_keys = (
        index.groupBy("key")
        .agg(count_distinct("item").alias("sharers"))
        .filter(col("sharers") > crowd)
    )
    by_frequency = Window.partitionBy("item").orderBy(desc("sharers"), "item_at", "key")
    ranked = index.join(hot_keys, "key").withColumn(
        "rank", row_number().over(by_frequency)
    )
    # At most two windows start at each token, so a longer prefix always meets the coverage threshold.
    top_ranked = ranked.filter(col("rank") < 2 * least_tokens)
    covered = F.size(
        array_distinct(
            flatten(collect_list(expr(_ITEM_POSITIONS_SQL)).over(by_frequency))
        )
    )
    return top_ranked.withColumn("covered", covered).filter(
        ~_meets_min_coverage(least_tokens, least_share)
    )[index.columns]


def find_candidate_windows(texts: DataFrame, index: DataFrame) -> DataFrame:
    """Return document windows that may match ``index``, each with its ``key`` and its tokens as ``values``.

    If the index keys are small enough to broadcast, non-matching windows are filtered out in the scan stage.
    """
    sizes = [row["size"] for row in index.select("size").distinct().collect()] or [1]
    # Generators are evaluated once per document, whereas plain aliases would be inlined at each use.
    templates = texts.select(
        "doc_id", explode(array(tokenize_text(col("text")))).alias("tokens")
    )
    templates = templates.withColumn(
        "template", explode(array(normalize_tokens(col("tokens"))))
    )
    keys = array(
        *[
            struct(lit(size).alias("size"), _window_hash(size).alias("key"))
            for size in sizes
        ]
    )
    windows = _explode_windows(templates, lit(min(sizes))).select("*", inline(keys))
    windows = narrow_to_keys(windows, index, ["key"]).filter(
        "at + size <= size(tokens)"
    )
    return windows.selectExpr(
        "doc_id", "at", "size", "key", "slice(tokens, at + 1, size) AS values"
    )


def join_windows(
    windows: DataFrame, index: DataFrame, boilerplate: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Join document windows to item windows on size and hash key.

    ``boilerplate`` windows are joined only for document-item pairs that also match a non-boilerplate window.
    """
    if boilerplate.isEmpty():
        return windows.join(index, ["size", "key"])
    boilerplate = scratch.stage(boilerplate, "stock")
    selective_index = scratch.stage(
        index.join(boilerplate, ["item", "item_at", "key"], "left_anti"), "telling"
    )
    hits = scratch.stage(windows.join(index, "key", "left_semi"), "hits")
    selective_matches = hits.join(selective_index, ["size", "key"])
    candidates = scratch.stage(
        selective_matches.select("doc_id", "item").distinct(), "suspects"
    )
    return selective_matches.unionByName(
        candidates.join(boilerplate, "item").join(hits, ["doc_id", "size", "key"])
    )


def _verify_window_pairs(pairs: DataFrame) -> DataFrame:
    """Keep window pairs whose literal tokens match, adding the placeholder value pairs as ``slots``.

    A window that is mostly placeholders is weak evidence, so its values must match too.
    """
    aligned_tokens_sql = """transform(values, (value, step) -> named_struct(
        'kind', item_template[step], 'old', item_values[step], 'new', lower(value)))"""
    is_placeholder = "startswith(pair.kind, '<')"
    return (
        pairs.withColumn("pairs", expr(aligned_tokens_sql))
        .filter(f"forall(pairs, pair -> {is_placeholder} OR pair.old = pair.new)")
        .withColumn("slots", expr(f"filter(pairs, pair -> {is_placeholder})"))
        .withColumn("verbatim", expr("forall(slots, slot -> slot.old = slot.new)"))
        .filter("verbatim OR 2 * size(slots) <= size")
    )


def _compute_match_coverage(matches: DataFrame) -> DataFrame:
    """Count the item tokens covered by matches for each document-item pair.

    Matches with the same offset between the two texts form an alignment. An alignment is consistent if each
    item value maps to a single replacement and distinct names stay distinct. For inconsistent alignments,
    only verbatim windows count.
    """

    def collect_distinct(array_sql: str, condition: str = "true") -> Column:
        return expr(
            f"array_distinct(flatten(collect_set({array_sql}) FILTER (WHERE {condition})))"
        )

    group_cols = ["doc_id", "item", "item_tokens"]
    alignments = matches.groupBy(*group_cols, expr("at - item_at")).agg(
        collect_distinct("slots").alias("slots"),
        collect_distinct(_ITEM_POSITIONS_SQL).alias("places"),
        collect_distinct(_ITEM_POSITIONS_SQL, "verbatim").alias("same"),
    )
    is_consistent = expr("""
        size(slots) = size(array_distinct(transform(slots, slot -> slot.old)))
        AND size(names) = size(array_distinct(names.new))""")
    return (
        alignments.withColumn(
            "names", expr(f"filter(slots, slot -> slot.kind = '{NAME}')")
        )
        .withColumn("places", when(is_consistent, col("places")).otherwise(col("same")))
        .groupBy(*group_cols)
        .agg(
            F.size(collect_distinct("places")).alias("covered"),
            F.size(collect_distinct("same")).alias("unchanged"),
        )
        .withColumn("changed", expr("covered > unchanged"))
    )
