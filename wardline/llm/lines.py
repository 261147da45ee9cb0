"""Remove exact and near-duplicate lines across a corpus. No Python code runs on executors.

Each line is normalised to lower-case runs of letters, marks and digits, then given a MinHash
signature over its character n-grams, only a few of which are affected by a typo. Lines that share
many n-grams are likely to match on a whole LSH band, so equi-joins on bands generate candidates.
Whether a candidate pair is a duplicate depends only on its edit similarity.
"""

import math
import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_join,
    array_position,
    array_prepend,
    array_size,
    bit_count,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    decode,
    encode,
    exists,
    explode,
    first,
    flatten,
    floor,
    get,
    greatest,
    isnull,
    levenshtein,
    lit,
    lower,
    lpad,
    pmod,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    repeat,
    replace,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from wardline.functions.logic import pushdown_barrier, let
from wardline.llm.buckets import Prefilter, cluster_candidates, find_shared_buckets
from wardline.llm.documents import document_key, unpack_columns, sanitize_text
from wardline.llm.repeats import deduplicate_segments, with_duplicates
from wardline.operators.keys import probably_among
from wardline.operators.skew import lookup_join, hash_salt
from wardline.session import configured
from wardline.sources.scratch import Scratch, workspace

# Matches words and the spaces between them. Common characters come first to avoid Unicode lookups.
_PHRASE_PATTERN = r"[\p{L}\p{N}\p{M}][a-z \p{L}\p{N}\p{M}]*(?<! )"

# The n-gram size starts at 2 and grows by one above each of these line lengths. Short lines need
# small n-grams to tolerate an edit, but unrelated long lines would share most n-grams that small.
_NGRAM_LENGTH_THRESHOLDS = (10, 32, 80, 256, 1024, 4096, 16384, 65536)

# UTF-32 is fixed-width, which allows random access to characters.
_CHARACTER_BYTES = 4

_BANDS, _BAND_HASHES = 32, 3

# Each band takes one bin from each third of the hash ring. Adjacent bins may resolve to the same
# hash, so each third uses a different stride.
_BAND_STEPS = (1, 7, 13)

# Bins per arc. Splitting the hash ring into arcs keeps the scan for each bin boundary short.
_ARC_MARKS = 12

# Hashes per n-gram for sizes 2, 3 and 4. These lines have too few n-grams to fill the hash ring.
_POINTS_PER_GRAM = (32, 16, 8)

# The JVM does not JIT-compile larger methods. This limit makes Spark split the signature code.
_CODEGEN_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}

# For large inputs, bands are searched in multiple passes to reduce peak disk usage.
_LINES_PER_PASS, _MOST_PASSES = 150_000, 16

# A sketch stores four bits of each hash. Lines that share a fifth of their n-grams match on about a
# quarter of these nibbles; less similar lines rarely share a band.
_SKETCH_WORDS = _BANDS * _BAND_HASHES // 16
_SKETCH_COLUMNS = [f"sketch_{word}" for word in range(_SKETCH_WORDS)]
_MAX_SKETCH_MISMATCHES = _BANDS * _BAND_HASHES * 3 // 4

# Buckets up to this size are prefiltered by sketch before any text is fetched.
_HOT_BUCKET_SIZE = 10_000

# Sample one in this many lines to detect hot buckets.
_HOT_BUCKET_SAMPLING = 64

# Maximum characters, including a trailing space, encoded as one symbol in the chunk comparison.
_CHUNK_SIZE = 8

# Up to this length, the exact edit distance is cheaper to compute than its bounds.
_SHORT_LINE = 64

# Above this length, a single pass over the words is the cheapest bound.
_LONG_LINE = 2048

# Prefix or suffix characters to compare per allowed edit. Unrelated texts differ in about 75% of
# their characters, so an affix this long normally exceeds the edit limit. The wider affix catches
# the few pairs that are similar there by chance.
_END_PER_EDIT, _WIDE_END_PER_EDIT = 1.5, 2.2

# Extra characters per affix, since short affixes are more likely to match by chance.
_END_MARGIN = 3

# Section and anchor lengths in characters. Lines are split at anchors that occur in both.
_SECTION, _ANCHOR = 48, 10


@dataclass(frozen=True)
class LineSimilarityConfig:
    """Similarity threshold for near-duplicate lines.

    Two lines match if ``1 - edit_distance / max_length``, measured on normalised text, is at least
    ``min_similarity``. Candidate recall is 98% for pairs that share half their n-grams and 70% for
    pairs that share a third. Typos, changed numbers and replaced words are therefore almost always
    detected, but a line with edits in most of its words can be missed.
    """

    min_similarity: float = 0.8

    def __post_init__(self) -> None:
        if not 0 < self.min_similarity <= 1:
            raise ValueError("min_similarity must be above 0 and at most 1")

    def allowed_edits(self, a: Column, b: Column) -> Column:
        """Return the maximum edit distance at which lines of lengths ``a`` and ``b`` match."""
        return floor(greatest(a, b) * (1 - self.min_similarity) + 1e-9).cast("int")


def deduplicate_lines(
    docs: DataFrame,
    nearness: LineSimilarityConfig = LineSimilarityConfig(),
    count_as: str | None = None,
) -> DataFrame:
    """Remove duplicate lines from ``text``, keeping the first line of each connected component.

    Lines are split on line feeds and ordered by ``doc_id`` (nulls last), then by position.

    All rows are returned. If set, ``count_as`` names a column for the number of lines removed.
    Lines without words, such as blank lines and horizontal rules, are always kept. Null text stays
    null, and text with every line removed becomes empty. Rows with the same id and text are treated
    as one document and get the same result.
    """
    with workspace(docs.sparkSession) as scratch:
        occurrences = _normalised_lines(docs)
        with Scratch(docs.sparkSession) as text_scratch:
            lines = deduplicate_segments(
                occurrences, text_scratch, first("text").alias("text")
            )
            members, sketches = _find_candidates(lines, nearness, scratch)
            candidate_payloads = _build_payloads(_filter_by_nodes(lines, sketches))
            payloads, lines = scratch.keep_all(candidate_payloads, lines.drop("text"))
        # Prefilter pairs, since unrelated lines can share a bucket when each has its own match in it.
        is_match = partial(_is_near_duplicate, nearness)
        prefilter = Prefilter(sketches, _any_sketches_match)
        clusters = cluster_candidates(
            members, payloads, is_match, scratch, screen=prefilter
        )
        annotated = with_duplicates(
            docs, occurrences, lines, clusters, col("place.line"), scratch
        )
    text = col("row.text")
    duplicate_indices = col("repeats")
    deduped_text = when(isnull(duplicate_indices), text).otherwise(
        _remove_lines(text, duplicate_indices)
    )
    count_columns = (
        {count_as: zeroifnull(array_size(duplicate_indices))} if count_as else {}
    )
    return unpack_columns(annotated, text=deduped_text, **count_columns)


def _extract_phrases(line: Column) -> Column:
    """Extract runs of single-spaced, lower-case words, giving far fewer matches than words would."""
    single_spaced = replace(lower(line), lit("  "), lit("\t"))
    return regexp_extract_all(single_spaced, lit(_PHRASE_PATTERN), 0)


def _normalised_lines(docs: DataFrame) -> DataFrame:
    """Return the ``place``, normalised ``text`` and ``digest`` of each line that contains words."""
    keyed = docs.select(pushdown_barrier(document_key()).alias("document"), "text")
    lines = keyed.select("document", posexplode_outer(F.split(sanitize_text(), "\n")))
    location = struct("document", col("pos").alias("line")).alias("place")
    text = pushdown_barrier(array_join(_extract_phrases(col("col")), " ")).alias("text")
    digest = struct(xxhash64("text").alias("a"), xxhash64(lit(1), "text").alias("b"))
    return (
        lines.select(location, text)
        .filter(col("text") != "")
        .withColumn("digest", digest)
    )


def _find_candidates(
    lines: DataFrame, nearness: LineSimilarityConfig, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return :func:`find_shared_buckets` for lines with a likely match, and those lines' sketches."""
    spark = lines.sparkSession
    num_passes = min(1 + lines.count() // _LINES_PER_PASS, _MOST_PASSES)
    bands_per_pass = math.ceil(_BANDS / num_passes)
    candidate_dfs = []
    with Scratch(spark) as search_scratch:
        with configured(spark, _CODEGEN_CONF):
            signatures = search_scratch.keep(_minhash_signatures(lines, nearness))
        hot_buckets = search_scratch.keep(_find_hot_buckets(signatures))
        hot_bucket_count = hot_buckets.count()
        for first_band in range(0, _BANDS, bands_per_pass):
            entries = _band_entries(signatures, first_band, bands_per_pass)
            if hot_bucket_count:
                entries = lookup_join(
                    entries, hot_buckets, ["bucket"], "left", hot_bucket_count
                )
                candidate_dfs.append(entries.filter("crowded").select("bucket", "node"))
                entries = entries.filter(isnull("crowded"))
            candidate_dfs.append(
                search_scratch.keep(_filter_candidate_entries(entries, nearness))
            )
        candidate_entries = search_scratch.keep(reduce(DataFrame.union, candidate_dfs))
        members = find_shared_buckets(candidate_entries, scratch, mostly_alone=False)
        sketches = collect_list(struct(*_SKETCH_COLUMNS)).alias("payload")
        candidates = _filter_by_nodes(signatures.drop("bands"), members)
        return members, scratch.keep(candidates.groupBy("node").agg(sketches))


def _filter_by_nodes(df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    # Use an inner join: Spark would push a semi join below the filter and shuffle every row.
    nodes = nodes_df.select("node").distinct()
    return probably_among(df, nodes, ["node"]).join(nodes, "node")


def _ngram_size(length: Column) -> Column:
    return 2 + sum(
        (length > threshold).cast("int") for threshold in _NGRAM_LENGTH_THRESHOLDS
    )


def _points(lines: DataFrame, nearness: LineSimilarityConfig) -> DataFrame:
    """Compute ``points``, the sorted character n-gram hashes of each space-padded line.

    Each line is also hashed with the n-gram size of the longest line it could match.
    """
    length = col("length")
    ngram_size = col("gram")
    hashes = col("hashes")
    max_match_length = floor(length / nearness.min_similarity + 1e-9)
    ngram_sizes = explode(sequence(_ngram_size(length), _ngram_size(max_match_length)))
    padding = repeat(lit(" "), ngram_size - 1)
    padded = encode(concat(padding, "text", padding), "UTF-32")
    offsets = sequence(
        lit(1), (length + ngram_size - 1) * _CHARACTER_BYTES, lit(_CHARACTER_BYTES)
    )

    def hash_ngrams(encoded: Column) -> Column:
        return transform(
            offsets, lambda offset: F.hash(substring(encoded, offset, col("width")))
        )

    def rehash(seed: Column) -> Column:
        return transform(hashes, lambda ngram_hash: F.hash(ngram_hash, seed))

    seeds = sequence(lit(1), get(lit(list(_POINTS_PER_GRAM)), ngram_size - 2))
    points = coalesce(flatten(transform(seeds, rehash)), hashes)
    return (
        lines.select("node", "text", pushdown_barrier(F.length("text")).alias("length"))
        .withColumn("gram", ngram_sizes)
        .withColumn("width", pushdown_barrier(ngram_size * _CHARACTER_BYTES))
        .withColumn("hashes", let(padded, hash_ngrams))
        .select("node", "length", sort_array(points).alias("points"))
    )


def _minhash_signatures(lines: DataFrame, nearness: LineSimilarityConfig) -> DataFrame:
    """Compute the LSH ``bands`` and sketch columns for each line and n-gram size.

    Uses one-permutation MinHash with rotation (Shrivastava and Li, 2014). Each MinHash value is the
    first hash on the ring at or after a fixed bin boundary. Two lines share a value with probability
    equal to their Jaccard similarity, and sorting a line's hashes once yields all of its values.
    """
    minhash_cols = [f"least_{index}" for index in range(_BANDS * _BAND_HASHES)]
    bin_starts = [
        2**32 * index // len(minhash_cols) - 2**31 for index in range(len(minhash_cols))
    ]
    arcs = range(len(bin_starts) // _ARC_MARKS)
    arc_starts = [
        array_position("marked", start).cast("int")
        for start in bin_starts[::_ARC_MARKS]
    ]
    bounds = col("bounds")
    arc_slices = [
        F.slice("marked", bounds[arc], bounds[arc + 1] - bounds[arc]) for arc in arcs
    ]

    def get_minhash(index: int) -> Column:
        arc = index // _ARC_MARKS
        position = array_position(f"arc_{arc}", bin_starts[index]).cast("int")
        point_index = bounds[arc] + position - (index + 2)
        return get("points", point_index % size("points")).alias(minhash_cols[index])

    def hash_band(band: int) -> Column:
        strides = enumerate(_BAND_STEPS)
        return F.hash(
            *[
                minhash_cols[third * _BANDS + band * stride % _BANDS]
                for third, stride in strides
            ]
        )

    def pack_nibbles(word: int) -> Column:
        nibbles = [
            col(name).cast("long").bitwiseAND(15)
            for name in minhash_cols[word::_SKETCH_WORDS]
        ]
        return reduce(
            lambda a, b: a.bitwiseOR(b), map(shiftleft, nibbles, range(0, 64, 4))
        )

    sketch = [
        pack_nibbles(word).alias(name) for word, name in enumerate(_SKETCH_COLUMNS)
    ]
    return (
        _points(lines, nearness)
        .withColumn("marked", sort_array(concat("points", lit(bin_starts))))
        .withColumn("bounds", array(*arc_starts, size("marked") + 1))
        .withColumns({f"arc_{arc}": arc_slices[arc] for arc in arcs})
        .select("node", "length", *map(get_minhash, range(len(minhash_cols))))
        .select(
            "node",
            "length",
            array(*map(hash_band, range(_BANDS))).alias("bands"),
            *sketch,
        )
    )


def _band_entries(signatures: DataFrame, first_band: int, num_bands: int) -> DataFrame:
    exploded = signatures.select(
        "*", posexplode(F.slice("bands", first_band + 1, num_bands))
    )
    bucket = shiftleft((col("pos") + first_band).cast("long"), 32) + col("col")
    return exploded.withColumn("bucket", bucket).drop("bands", "pos", "col")


def _find_hot_buckets(signatures: DataFrame) -> DataFrame:
    """Find buckets with roughly ``_HOT_BUCKET_SIZE`` lines or more.

    The size only determines a bucket's search strategy, so an estimate is sufficient.
    """
    sampled = signatures.filter(hash_salt(["node"], _HOT_BUCKET_SAMPLING) == 0)
    bucket_counts = _band_entries(sampled, 0, _BANDS).groupBy("bucket").count()
    hot_buckets = bucket_counts.filter(
        col("count") * _HOT_BUCKET_SAMPLING > _HOT_BUCKET_SIZE
    )
    return hot_buckets.select("bucket", lit(True).alias("crowded"))


def _sketches_match(a: Column, b: Column) -> Column:
    def count_mismatched_nibbles(field: str) -> Column:
        bits = a[field].bitwiseXOR(b[field])
        for shift in (1, 2):
            bits = bits.bitwiseOR(shiftrightunsigned(bits, shift))
        return bit_count(bits.bitwiseAND(0x1111111111111111))

    return sum(map(count_mismatched_nibbles, _SKETCH_COLUMNS)) <= _MAX_SKETCH_MISMATCHES


def _any_sketches_match(a: Column, b: Column) -> Column:
    # Fast path: most lines have one sketch, and codegen only applies outside higher-order functions.
    first_match = _sketches_match(get(a, 0), get(b, 0))
    any_match = exists(
        a, lambda left: exists(b, lambda right: _sketches_match(left, right))
    )
    return first_match | ((size(a) + size(b) > 2) & any_match)


def _filter_candidate_entries(
    entries: DataFrame, nearness: LineSimilarityConfig
) -> DataFrame:
    """Keep entries whose bucket contains another line with a similar length and sketch."""
    aliases = "own", "other"
    # A sort-merge join reuses one shuffle for both sides, and neither side has to fit in memory.
    left, right = (entries.hint("merge").alias(alias) for alias in aliases)
    lengths = [col(f"{alias}.length") for alias in aliases]
    sketches = [
        struct(*[f"{alias}.{name}" for name in _SKETCH_COLUMNS]) for alias in aliases
    ]
    join_condition = (
        (col("own.bucket") == col("other.bucket"))
        & (col("own.node") != col("other.node"))
        & (F.abs(operator.sub(*lengths)) <= nearness.allowed_edits(*lengths))
        & _sketches_match(*sketches)
    )
    return left.join(right, join_condition, "semi").select("bucket", "node")


def _build_payloads(lines: DataFrame) -> DataFrame:
    length = F.length("text").alias("length")
    symbols = _encode_word_chunks(col("text")).alias("symbols")
    return lines.select("node", struct("text", length, symbols).alias("payload"))


def _encode_word_chunks(text: Column) -> Column:
    """Encode each word chunk as one character by hashing into 2^20 code points starting at 2^16."""

    def hash_to_code_point(chunk: Column) -> Column:
        return lpad(F.hex(pmod(xxhash64(chunk), lit(2**20)) + 2**16), 8, "0")

    chunks = regexp_extract_all(text, lit(f"[^ ]{{1,{_CHUNK_SIZE - 1}}} ?"), 0)
    return decode(
        unhex(array_join(transform(chunks, hash_to_code_point), "")), "UTF-32"
    )


def _is_near_duplicate(nearness: LineSimilarityConfig, a: Column, b: Column) -> Column:
    """Check exactly whether two lines are within the edit limit, running the cheapest tests first.

    Edit distance takes quadratic time, so bounds are tried first. Word-by-word, chunk-level and
    section-level distances give upper bounds; prefix and suffix distances give lower bounds. Lines
    that differ in both prefix and suffix are usually unrelated, so lower bounds run first for them
    unless they are long. The full character-level distance is only computed when the bounds are
    inconclusive.
    """
    allowed = nearness.allowed_edits(a.length, b.length)
    chunks_match = _within(a.symbols, b.symbols, (allowed / _CHUNK_SIZE).cast("int"))
    is_long = a.length > _LONG_LINE
    likely_unrelated = (
        ~is_long & _affix_differs(F.left, a, b) & _affix_differs(F.right, a, b)
    )
    affix_over_limit = partial(_an_end_differs, a, b, allowed)
    return (
        when(F.abs(a.length - b.length) > allowed, False)
        .when(
            likely_unrelated
            & (affix_over_limit(_END_PER_EDIT) | affix_over_limit(_WIDE_END_PER_EDIT)),
            False,
        )
        .when(a.length <= _SHORT_LINE, _within(a.text, b.text, allowed))
        .when(is_long & (_edit_distance_upper_bound(a.text, b.text) <= allowed), True)
        .when(chunks_match, True)
        .when(~likely_unrelated & affix_over_limit(_END_PER_EDIT), False)
        .when(_sections_within(a, b, allowed), True)
        .otherwise(_within(a.text, b.text, allowed))
    )


def _within(a: Column, b: Column, max_edits: Column) -> Column:
    return call_function("levenshtein", a, b, max_edits) >= 0


def _affix_differs(
    get_affix: Callable[[Column, Column], Column], a: Column, b: Column
) -> Column:
    return get_affix(a.text, lit(_ANCHOR)) != get_affix(b.text, lit(_ANCHOR))


def _an_end_differs(a: Column, b: Column, allowed: Column, per_edit: float) -> Column:
    """Check if the prefixes or suffixes alone exceed the edit limit, e.g. around a shared quote.

    Trimming the same number of characters from the same end never increases the edit distance.
    """
    trim_length = greatest(a.length, b.length) - ceil(
        allowed * per_edit + _END_MARGIN
    ).cast("int")

    def exceeds_limit(get_affix: Callable[[Column, Column], Column]) -> Column:
        affixes = [get_affix(line.text, line.length - trim_length) for line in (a, b)]
        return _affix_differs(get_affix, a, b) & (levenshtein(*affixes) > allowed)

    return exceeds_limit(F.left) | exceeds_limit(F.right)


def _sections_within(a: Column, b: Column, allowed: Column) -> Column:
    """Check whether the total edit distance between corresponding sections is within ``allowed``.

    Any split gives an upper bound. Splitting at anchors keeps it tight, even if words have shifted.
    """

    def locate_anchor(index: Column) -> Column:
        position = index * _SECTION
        anchor = substring(a.text, position, _ANCHOR)
        search_start = greatest(position - allowed, lit(1))
        return struct(
            position.alias("a"), F.position(anchor, b.text, search_start).alias("b")
        )

    def split_sections(line: Column, splits: Column) -> Column:
        starts = array_prepend(splits, 1)
        stops = array_append(splits, line.length + 1)
        return zip_with(
            starts, stops, lambda start, stop: substring(line.text, start, stop - start)
        )

    def subtract_edits(remaining: Column, pair: Column) -> Column:
        edits = call_function("levenshtein", pair.a, pair.b, remaining)
        updated = let(
            edits,
            lambda distance: when(distance < 0, -1).otherwise(remaining - distance),
        )
        return when((remaining < 0) | (pair.a == pair.b), remaining).otherwise(updated)

    def is_within_limit(splits: Column) -> Column:
        sections_a = split_sections(a, splits.a)
        sections_b = split_sections(b, sort_array(splits.b))
        pairs = zip_with(
            sections_a, sections_b, lambda x, y: struct(x.alias("a"), y.alias("b"))
        )
        return (size(splits) > 0) & (aggregate(pairs, allowed, subtract_edits) >= 0)

    # A sequence with a step may throw, so Spark would evaluate it after the join instead of in it.
    indices = sequence(lit(1), greatest((a.length / _SECTION).cast("int"), lit(1)))
    return let(
        F.filter(transform(indices, locate_anchor), lambda split: split.b > 0),
        is_within_limit,
    )


def _edit_distance_upper_bound(a: Column, b: Column) -> Column:
    """Upper-bound the edit distance in one pass over the words. Tight if words were only replaced."""

    def count_edits(word_a: Column, word_b: Column) -> Column:
        unpaired_cost = F.length(coalesce(word_a, word_b)) + 1
        return when(word_a == word_b, 0).otherwise(
            coalesce(levenshtein(word_a, word_b), unpaired_cost)
        )

    return aggregate(
        zip_with(F.split(a, " "), F.split(b, " "), count_edits), lit(0), operator.add
    )


def _remove_lines(text: Column, line_indices: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_indices
        )
        return array_join(
            transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return let(F.split(text, "\n"), join_remaining)
