"""Detect personal data (PII) by its format and preceding context, using only DataFrame operations.

Well-formed emails, IP addresses, card numbers and phone numbers are the seeds. The one or two words before
an identifier are its context *patterns*. As in Agichtein and Gravano, "Snowball" (2000), patterns and
instances are bootstrapped iteratively: a pattern is trusted if most of its occurrences in the corpus are
followed by trusted instances, and any other identifiers that follow it become instances too. For example,
"reach me on" can be learned from phone numbers and then match a chat handle, which yields further patterns,
while a generic word such as "the" is never trusted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatetally.functions.columns import ColumnOrName, as_column
from gatetally.llm.corpus import (
    HOT_KEY_ROWS,
    Corpus,
    evaluate_once,
    int_divide,
    stored,
    text_or_empty,
    exclusive_running_sum,
)
from gatetally.operators.skew import MAX_BROADCAST_ROWS, salted_join
from gatetally.storage import temporary_folder

# Seed regexes. The lookbehinds and possessive quantifiers do not change what matches; they keep matching
# linear and avoid stack overflows on very long runs of letters or digits.
SEED_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

# A candidate personal identifier: a token containing a digit, "@" or "_", plus any trailing digit groups.
_IDENTIFIER = (
    r"(?:\([0-9]++\) ?)?(?<![\p{L}0-9_@.+-])(?=[\p{L}.+-]*+[0-9_@])[\p{L}0-9_@+]"
    r"(?:[.+-]?[\p{L}0-9_@])*+(?:(?<=[0-9])[ ()-]{1,2}[0-9]++)*+"
)
_MIN_IDENTIFIER_LENGTH = 5
_UNKNOWN = "unknown"
_IDENTIFIER_PREFILTER = "[0-9_@]"

# A pattern must lie within this many characters before its identifier, which also bounds its size.
_CONTEXT_CHARS = 64

# Indexing into a string takes a linear scan, so redaction works on chunks of this many characters.
_CHUNK_CHARS = 256


def find_personal_data(
    documents: DataFrame,
    seeds: DataFrame | None = None,
    rounds: int = 3,
    min_confidence: float = 0.5,
    min_instances: int = 3,
) -> DataFrame:
    """Return each row's ``doc_id``, ``text`` and personal data ``spans``, with spans sorted by start offset.

    A span has ``start`` and ``end`` (code points, end exclusive), ``kind``, ``confidence`` and a
    ``well_formed`` flag. Well-formed spans match a regex in ``SEED_PATTERNS`` and pass its validation; they
    are always reported, and may overlap if their kinds differ. Other spans are mentions of the optional
    ``seeds`` (``value``, ``kind``) or of instances found in up to ``rounds`` iterations, and never overlap.
    A context pattern needs ``min_confidence`` and ``min_instances`` distinct trusted instances, and
    propagates their most common kind.

    NULL and empty texts have no spans; long texts are not truncated. Duplicate rows and rows with a NULL id
    each get their spans, but duplicates add no instances to a pattern. Ties between kinds are broken
    alphabetically. Other columns are ignored, and empty input gives empty output.
    """
    texts = Corpus.of(documents).select("doc_id", text_or_empty().alias("text"))
    spans = _bootstrap_spans(texts, seeds, rounds, min_confidence, min_instances)
    return texts.join(spans, "key", "left").select(
        "doc_id", "text", F.coalesce("spans", F.array()).alias("spans")
    )


def redact_documents(
    documents: DataFrame,
    seeds: DataFrame | None = None,
    rounds: int = 3,
    min_confidence: float = 0.5,
    min_instances: int = 3,
) -> DataFrame:
    """Redact the spans found by ``find_personal_data``, preserving all rows and columns. A NULL text stays NULL."""
    corpus = Corpus.of(documents)
    spans = _bootstrap_spans(
        corpus.select(text_or_empty().alias("text")),
        seeds,
        rounds,
        min_confidence,
        min_instances,
    )
    return corpus.rewritten(spans, redact)


def redact(text: ColumnOrName = "text", spans: ColumnOrName = "spans") -> Column:
    """Replace each span in the text with its kind in brackets. Overlapping spans share one placeholder.

    Spans must be sorted by start offset. Cost scales with text length plus span count, not their product.
    """

    def build_redacted_text(inputs: Column) -> Column:
        def redact_span(span: Column, index: Column) -> Column:
            # All earlier spans have ended if and only if that many end offsets are at or before this start.
            previous_end = inputs["ends"][index]
            start = span["start"]
            first_chunk, last_chunk = (
                int_divide(offset, _CHUNK_CHARS).cast("int")
                for offset in (previous_end, start)
            )
            chunk_text = F.array_join(
                F.slice(
                    inputs["chunks"], first_chunk + 1, last_chunk - first_chunk + 1
                ),
                "",
            )
            gap = F.substring(
                chunk_text, previous_end % _CHUNK_CHARS + 1, start - previous_end
            )
            return F.when(
                previous_end <= start,
                F.concat(gap, F.lit("["), span["kind"], F.lit("]")),
            )

        trailing_text = F.substr(text, F.element_at(inputs["ends"], -1) + 1)
        return F.concat(
            F.array_join(F.transform(spans, redact_span), ""), trailing_text
        )

    chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK_CHARS}}}+"), 0)
    ends = F.sort_array(
        F.array_prepend(as_column(spans)["end"], F.lit(0).cast("bigint"))
    )
    return evaluate_once(
        F.struct(chunks.alias("chunks"), ends.alias("ends")), build_redacted_text
    )


def _bootstrap_spans(
    texts: DataFrame,
    seeds: DataFrame | None,
    rounds: int,
    min_confidence: float,
    min_instances: int,
) -> DataFrame:
    """Alternately score patterns and instances, then materialize the ``spans`` of each ``key`` that has any."""
    with temporary_folder(texts.sparkSession, "personal-data") as temp_dir:
        mentions = stored(_extract_mentions(texts), temp_dir)
        instances = stored(_seed_instances(mentions, seeds), temp_dir)
        edges = (
            mentions.select("value", F.explode("patterns").alias("pattern"))
            .groupBy("pattern", "value")
            .count()
        )
        edges = stored(edges, temp_dir)
        patterns = stored(
            _induce_patterns(texts, edges, min_instances, temp_dir), temp_dir
        )
        for _ in range(rounds):
            trusted_patterns = stored(
                _select_trusted_patterns(
                    patterns, edges, instances, min_confidence, min_instances
                ),
                temp_dir,
            )
            if trusted_patterns.isEmpty():
                break
            instances = stored(
                _rescore_instances(instances, edges, trusted_patterns), temp_dir
            )
        return stored(_collect_spans(mentions, instances))


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def compute_luhn_term(digit: Column, position: Column) -> Column:
        # The Luhn checksum doubles every second digit from the right and sums the digits of the result.
        return (
            F.when(position % 2 == 0, digit)
            .otherwise(F.translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    digits = _extract_digits(value)
    checksum = F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), compute_luhn_term),
        F.lit(0),
        lambda acc, term: acc + term,
    )
    return F.when(F.length(digits).between(16, 19), checksum % 10 == 0).otherwise(False)


_VALIDATORS: dict[str, Callable[[Column], Column]] = {
    "ip": _is_ip_address,
    "card": _is_card_number,
    "phone": lambda value: F.length(_extract_digits(value)).between(8, 15),
    _UNKNOWN: lambda value: F.length(value) >= _MIN_IDENTIFIER_LENGTH,
}


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}++"), 0)


def _extract_matches(kind: str, regex: str) -> Column:
    """Extract all regex matches, each with the length and trailing context of the gap since the previous match."""
    values = F.regexp_extract_all("text", F.lit(regex), 0)
    matches_with_gaps = F.arrays_zip(
        values.alias("value"), F.split("text", regex).alias("gap")
    )
    return F.transform(
        matches_with_gaps,
        lambda match, index: F.struct(
            F.lit(kind).alias("kind"),
            index.alias("number"),
            match["value"].alias("value"),
            F.length(match["gap"]).alias("gap"),
            F.right(match["gap"], F.lit(_CONTEXT_CHARS)).alias("context"),
        ),
    )


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Extract the offsets, value and patterns of well-formed matches and of identifiers that do not overlap them."""
    regex_by_kind = {**SEED_PATTERNS, _UNKNOWN: _IDENTIFIER}
    kind, value = F.col("kind"), F.col("value")
    # A running sum of gap and match lengths gives the offsets without rescanning the text.
    start = exclusive_running_sum(
        F.col("gap") + F.length(value), ["key", "kind"], ["number"]
    ) + F.col("gap")
    is_valid = F.coalesce(
        *(
            F.when(kind == name, validator(value))
            for name, validator in _VALIDATORS.items()
        ),
        F.lit(True),
    )
    matches = (
        texts.filter(F.col("text").rlike(_IDENTIFIER_PREFILTER))
        .select(
            "key",
            F.inline(
                F.concat(
                    *(
                        _extract_matches(*kind_and_regex)
                        for kind_and_regex in regex_by_kind.items()
                    )
                )
            ),
        )
        .filter(value.isNotNull())
        .repartition("key")
        .withColumn("start", start)
        .filter(is_valid)
        .withColumns(
            {"end": F.col("start") + F.length(value), "well_formed": kind != _UNKNOWN}
        )
    )

    well_formed = F.col("well_formed")
    doc_window = Window.partitionBy("key")
    previous_end = F.max(F.when(well_formed, F.col("end"))).over(
        doc_window.orderBy("start")
    )
    next_start = F.min(F.when(well_formed, F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    )
    overlaps = F.coalesce(
        (previous_end > F.col("start")) | (next_start < F.col("end")), F.lit(False)
    )
    # Only words after the previous identifier count as context for this one.
    words = _extract_words(F.element_at(F.split("context", _IDENTIFIER), -1))
    second_last, last = (
        F.try_element_at(words, F.lit(position)) for position in (-2, -1)
    )
    patterns = F.array_compact(F.array(last, F.concat(second_last, F.lit(" "), last)))
    return (
        matches.withColumn("overlaps", overlaps)
        .filter(well_formed | ~F.col("overlaps"))
        .select(
            "key",
            "start",
            "end",
            "kind",
            "well_formed",
            "value",
            patterns.alias("patterns"),
        )
    )


def _seed_instances(mentions: DataFrame, seeds: DataFrame | None) -> DataFrame:
    """Count the ``mentions`` of each ``value``, and initialize seeds with a ``kind`` and a ``confidence`` of 1."""
    rows = mentions.select(
        "value",
        F.when(F.col("well_formed"), F.col("kind")).alias("kind"),
        F.lit(1).alias("seen"),
    )
    if seeds is not None:
        rows = rows.unionByName(seeds.select("value", "kind", F.lit(0).alias("seen")))
    return rows.groupBy("value").agg(
        F.sum("seen").alias("mentions"),
        F.min("kind").alias("kind"),
        F.when(F.count("kind") > 0, 1.0).alias("confidence"),
    )


def _induce_patterns(
    texts: DataFrame, edges: DataFrame, min_instances: int, temp_dir: str
) -> DataFrame:
    """Select patterns with at least ``min_instances`` distinct ``values`` and count their corpus ``occurrences``."""
    candidates = edges.groupBy("pattern").agg(
        F.count("*").alias("values"), F.sum("count").alias("announced")
    )
    candidates = stored(candidates.filter(F.col("values") >= min_instances), temp_dir)
    pattern_keys = candidates.select("pattern")
    if pattern_keys.count() <= MAX_BROADCAST_ROWS:
        pattern_keys = F.broadcast(pattern_keys)

    text = F.col("text")
    stripped_text = F.when(
        text.rlike(_IDENTIFIER_PREFILTER), F.regexp_replace(text, _IDENTIFIER, " ")
    ).otherwise(text)
    words = texts.select(_extract_words(stripped_text).alias("words")).select(
        "words", F.size("words").alias("size")
    )
    position = F.col("place")
    word = F.get("words", position)
    previous_word = F.get("words", position - 1)
    counts = (
        words.withColumn(
            "place",
            F.explode(F.sequence(F.lit(0), F.greatest(F.col("size") - 1, F.lit(0)))),
        )
        .select(
            F.explode(F.array(word, F.concat(previous_word, F.lit(" "), word))).alias(
                "pattern"
            )
        )
        .join(pattern_keys, "pattern", "left_semi")
        .groupBy("pattern")
        .count()
    )
    return candidates.join(counts, "pattern", "left").select(
        "pattern", "values", F.greatest("count", "announced").alias("occurrences")
    )


def _select_trusted_patterns(
    patterns: DataFrame,
    edges: DataFrame,
    instances: DataFrame,
    min_confidence: float,
    min_instances: int,
) -> DataFrame:
    """Select patterns by their mean instance confidence over all occurrences, discounted for low support."""
    support = F.col("support")
    confidence = F.col("evidence") / F.col("occurrences") * support / (support + 1)
    return (
        _with_trusted_instances(edges, instances)
        .groupBy("pattern")
        .agg(
            F.sum(F.col("count") * F.col("confidence")).alias("evidence"),
            F.count("*").alias("support"),
            F.mode("kind", deterministic=True).alias("kind"),
        )
        .filter(support >= min_instances)
        .join(patterns, "pattern")
        .select("pattern", "values", "kind", F.round(confidence, 9).alias("confidence"))
        .filter(F.col("confidence") >= min_confidence)
    )


def _rescore_instances(
    instances: DataFrame, edges: DataFrame, trusted_patterns: DataFrame
) -> DataFrame:
    """Update each instance with the confidence and kind of its best pattern, unless it already scores higher."""
    trusted_edges = salted_join(
        edges, trusted_patterns, ["pattern"], "values", rows_per_slice=HOT_KEY_ROWS
    )
    candidate_scores = trusted_edges.select(
        "value", F.lit(0).alias("mentions"), "kind", "confidence"
    )
    best_candidate = F.min(
        F.when(F.col("confidence").isNotNull(), F.struct(-F.col("confidence"), "kind"))
    )
    return (
        instances.unionByName(candidate_scores)
        .groupBy("value")
        .agg(
            F.sum("mentions").alias("mentions"),
            best_candidate["kind"].alias("kind"),
            F.max("confidence").alias("confidence"),
        )
    )


def _with_trusted_instances(df: DataFrame, instances: DataFrame) -> DataFrame:
    trusted_instances = instances.filter(F.col("confidence").isNotNull())
    return salted_join(
        df, trusted_instances, ["value"], "mentions", rows_per_slice=HOT_KEY_ROWS
    )


def _collect_spans(mentions: DataFrame, instances: DataFrame) -> DataFrame:
    span = F.struct("start", "end", "kind", "confidence", "well_formed").alias("span")
    well_formed_mentions = mentions.filter(F.col("well_formed")).withColumn(
        "confidence", F.lit(1.0)
    )
    inferred_mentions = _with_trusted_instances(
        mentions.filter(~F.col("well_formed")).drop("kind", "patterns"), instances
    )
    all_spans = well_formed_mentions.select("key", span).unionByName(
        inferred_mentions.select("key", span)
    )
    return all_spans.groupBy("key").agg(
        F.sort_array(F.collect_list("span")).alias("spans")
    )
