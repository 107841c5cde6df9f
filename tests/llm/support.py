"""Small synthetic corpora and pure-Python reference implementations of the operators."""

import re
from fractions import Fraction
from hashlib import sha256
from itertools import combinations
from operator import eq
from random import Random

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Names that collide with the operators' intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "id",
        "version",
        "node",
        "root",
        "count",
        "label",
        "window",
        "shingle",
        "leaf",
        "weight",
        "rows",
        "tile",
    ),
    *(
        "_id",
        "_version",
        "_found",
        "_value",
        "_blocks",
        "_turn",
        "_clean",
        "_kept_rows",
        "_range",
        "_salt",
        "a.b c",
    ),
    *("task", "verdicts", "spans", "pair", "digest", "_digest", "_tokens", "_rest"),
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n ",
    "one",
    "\x00 \x00\x00",
    "é 😀 ÉÉ x\x0b\x0cy\r\n",
    "x" * 300,
)


def generate_text(seed, num_words, vocabulary=5_000):
    """Generate a text of ``num_words`` random words with no digits."""
    rng = Random(seed)
    digits_to_letters = str.maketrans("0123456789", "bakorimelu")
    return " ".join(
        f"w{rng.randrange(vocabulary)}".translate(digits_to_letters)
        for _ in range(num_words)
    )


def make_documents_df(spark, texts, num_partitions=3):
    """Create a documents DataFrame from ``(id, text)`` tuples or from plain texts, which get ids starting at 0."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA).repartition(num_partitions)


def collect_by_id(df, id_column="doc_id"):
    return {row[id_column]: row for row in df.collect()}


def load_texts(spark, data_dir, table="documents"):
    return dict(
        row[:2] for row in spark.read.parquet(f"{data_dir}/{table}.parquet").collect()
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def reference_passage_dedup(texts, ngram_size):
    """Return each document's words after removing those covered by an n-gram that occurs earlier in the corpus."""
    seen, deduplicated = set(), {}
    for doc_id in sorted(texts):
        words, duplicate_positions = split_words(texts[doc_id]), set()
        for start in range(len(words) - ngram_size + 1):
            ngram = tuple(words[start : start + ngram_size])
            if ngram in seen:
                duplicate_positions.update(range(start, start + ngram_size))
            seen.add(ngram)
        deduplicated[doc_id] = [
            word for i, word in enumerate(words) if i not in duplicate_positions
        ]
    return deduplicated


def reference_duplicate_byte_masks(texts, window_size):
    """Return each document's mask of bytes in a ``window_size``-byte substring shared with a lower-id document."""
    seen, masks = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [
            data[start : start + window_size]
            for start in range(len(data) - window_size + 1)
        ]
        masks[doc_id] = bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen:
                masks[doc_id][start : start + window_size] = b"\1" * window_size
        seen.update(windows)
    return masks


def reference_periodic_runs(words, min_words=6, min_repeats=4):
    """Return each periodic run as ``(start, length, period)``, by brute force over all periods and positions."""
    runs = {}
    for period in range(1, len(words) // min_repeats + 1):
        match_mask = bytes(map(eq, words, words[period:]))
        min_matches = max(min_words, min_repeats * period) - period
        for match in (
            re.finditer(rb"\x01{%d,}" % min_matches, match_mask)
            if b"\1" * min_matches in match_mask
            else ()
        ):
            runs.setdefault((match.start(), len(match[0]) + period), period)
    return sorted(
        ((*span, period) for span, period in runs.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_run_summary(doc_id, words):
    """Return the expected summary row for a document's periodic runs."""
    runs = reference_periodic_runs(words)
    dropped_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    cleaned_text = " ".join(
        word for i, word in enumerate(words) if i not in dropped_positions
    )
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    top_run_stats = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    return (
        doc_id,
        len(runs),
        *top_run_stats,
        *(
            sha256(text.encode()).hexdigest()
            for text in (serialized_runs, cleaned_text)
        ),
    )


def reference_benchmark_hits(texts, benchmark_items, ngram_size=10):
    """Return each document's word count, contaminated word positions and matching benchmark item ids."""

    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    ngram_index, results = {}, {}
    for item_id, words in (
        (item_id, tokenize(text)) for item_id, text in benchmark_items
    ):
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            ngram_index.setdefault(words[start : start + ngram_size], set()).add(
                item_id
            )
    lengths = {len(ngram) for ngram in ngram_index}
    for doc_id, text in texts.items():
        words = tokenize(text)
        hit_positions = set()
        item_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if matched_ids := ngram_index.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    item_ids |= matched_ids
        results[doc_id] = len(words), hit_positions, sorted(item_ids - {None})
    return results


def shingle_set(text, shingle_size):
    words = tuple(split_words(ascii_lower(text)))
    return {
        words[start : start + shingle_size]
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_near_duplicate_clusters(texts, shingle_size):
    """Cluster documents by comparing all pairs and linking those with Jaccard similarity of at least 0.8.

    Return each document's shingle count, the minimum id in its cluster, and whether that id is its own.
    """
    shingles = {
        doc_id: shingle_set(text, shingle_size) for doc_id, text in texts.items()
    }

    def is_near_duplicate(left, right):
        if not left or 5 * min(len(left), len(right)) < 4 * max(len(left), len(right)):
            return False
        intersection_size = len(left & right)
        return 100 * intersection_size >= 80 * (
            len(left) + len(right) - intersection_size
        )

    cluster_ids = reference_connected_components(
        shingles,
        (
            pair
            for pair in combinations(shingles, 2)
            if is_near_duplicate(*map(shingles.get, pair))
        ),
    )
    return {
        doc_id: (
            len(shingles[doc_id]),
            cluster_ids[doc_id],
            cluster_ids[doc_id] == doc_id,
        )
        for doc_id in shingles
    }


def format_spans(spans):
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end, *_ in spans)
