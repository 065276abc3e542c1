"""Extract the main text of each page by diffing it against the pages with the nearest URLs.

Pages that are neighbours in a host's URL order usually share a template. Each page's text lines are
aligned with its neighbours' by longest common subsequence, and the shared lines are removed. Markup
heuristics handle what diffing can't detect, such as rotating adverts, comments and boilerplate on
single-page hosts.

Pages are parsed once and their lines shuffled once, range-partitioned by URL. A large host, or a
heavily duplicated URL, spans many ranges. Each range first receives the line hashes of its own
pages and of a few just outside it, so the result doesn't depend on the partition boundaries.
"""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict, deque
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallymart.llm import urls
from tallymart.llm.arrays import to_record_batches, rows
from tallymart.llm.html_lines import ARTICLE, FURNITURE, Line, text_lines

NEIGHBOURS = 4
PAGES_PER_RANGE = 100_000
# Every task holds the boundary URLs of all ranges, so cap the count and let ranges grow instead.
MAX_RANGES = 1 << 15

# Lines marked as article are removed only if all neighbours, and at least this many, share them.
_MIN_NEIGHBOURS_TO_OVERRIDE_MARKUP = 3
# Above this content overlap, a neighbour is a near-duplicate and can't reveal the template.
_DUPLICATE_OVERLAP_THRESHOLD = 0.6
# Fewer unique characters than this, such as a date or a counter, don't make a page distinct.
_MIN_UNIQUE_TEXT_LENGTH = 40
# Minimum fraction of a page's unique text that its article must cover, with and without a title.
_SHARE_WITH_TITLE = 1 / 3
_SHARE_WITHOUT_TITLE = 2 / 3
_LINE_METADATA_DTYPE = np.dtype(("<u4", len(Line._fields) - 1))
_SORT_KEYS = ["host", "location", "tie"]
_BOUNDARY_SCHEMA = pa.schema(
    {
        "range": pa.int32(),
        "host": pa.string(),
        "location": pa.string(),
        "tie": pa.int64(),
    }
)
_PARTITIONED_SCHEMA = pa.schema(
    [
        *_BOUNDARY_SCHEMA,
        ("is_page", pa.bool_()),
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("content", pa.binary()),
        ("marks", pa.binary()),
    ]
)
_EXTRACTED_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "text": pa.string(),
        "partner_id": pa.int64(),
        "lines_shared": pa.int64(),
        "lines_marked": pa.int64(),
    }
)


def common_lines(hashes: Sequence[int], other_hashes: Sequence[int]) -> set[int]:
    """Return the positions in `hashes` of a longest common subsequence (Hirschberg's algorithm).

    Rows of the LCS table are computed as bit vectors, so even very long pages use little memory.
    """

    def lcs_lengths(left: list[int], right: list[int]) -> np.ndarray:
        occurrences = defaultdict(list)
        full_mask = (1 << len(right)) - 1
        for position, line in enumerate(right):
            occurrences[line].append(position)
        masks = {
            line: sum(1 << p for p in idx)
            for line, idx in occurrences.items()
            if len(idx) > 4
        }
        row = full_mask
        for line in left:
            matches = row & (
                masks.get(line) or sum(1 << p for p in occurrences.get(line, ()))
            )
            row = (row + matches | row - matches) & full_mask
        deltas = np.frombuffer(
            (row ^ full_mask).to_bytes(len(right) // 8 + 1, "little"), np.uint8
        )
        return np.append(
            0, np.unpackbits(deltas, bitorder="little")[: len(right)].cumsum()
        )

    shared = set()
    stack = [(range(len(hashes)), other_hashes)]
    while stack:
        positions, right = stack.pop()
        common = {hashes[p] for p in positions}.intersection(right)
        positions = [p for p in positions if hashes[p] in common]
        left, right = [hashes[p] for p in positions], [
            line for line in right if line in common
        ]
        if len(common) <= 1 or left == right:
            shared.update(positions[: len(right)])
            continue
        mid = len(left) // 2
        totals = (
            lcs_lengths(left[:mid], right)
            + lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
        )
        split = int(totals.argmax())
        stack += [(positions[:mid], right[:split]), (positions[mid:], right[split:])]
    return shared


def _hash_lines(lines: Sequence[Line]) -> list[int]:
    return [xxhash.xxh64_intdigest(line.text.encode()) for line in lines]


def _content_positions(lines: Sequence[Line]) -> set[int]:
    return {i for i, line in enumerate(lines) if line.role != FURNITURE}


def _size(lines: Sequence[Line], positions: Iterable[int]) -> int:
    return sum(len(lines[i].text) for i in positions)


def template_lines(
    lines: Sequence[Line], neighbours: Sequence[Sequence[int]]
) -> set[int]:
    """Return the positions of lines shared with at least half of the non-duplicate neighbours."""
    hashes, content = _hash_lines(lines), _content_positions(lines)
    alignments = [common_lines(hashes, neighbour) for neighbour in neighbours]
    article = {i for i in content if lines[i].role == ARTICLE}
    if len(alignments) > 1 and not article:
        # Exclude lines shared by all neighbours from the duplicate check, if enough text remains.
        remaining = content - set.intersection(*alignments)
        content = (
            remaining if _size(lines, remaining) >= _MIN_UNIQUE_TEXT_LENGTH else content
        )
    max_overlap = _DUPLICATE_OVERLAP_THRESHOLD * _size(lines, content)
    eligible = [
        shared for shared in alignments if _size(lines, shared & content) <= max_overlap
    ]
    votes = Counter(position for shared in eligible for position in shared)
    min_article_votes = max(len(eligible), _MIN_NEIGHBOURS_TO_OVERRIDE_MARKUP)
    return {
        i
        for i, n in votes.items()
        if n >= (min_article_votes if i in article else len(eligible) / 2)
    }


def article_lines(lines: Sequence[Line], unique_positions: set[int]) -> list[int]:
    """Return the sorted positions of the unique lines that make up a page's article.

    If the markup doesn't identify the article, use the smallest element around the first heading
    (or else the longest line) that covers enough of the unique text, plus any lines with the same
    DOM paths as those inside it.
    """
    positions = sorted(unique_positions)
    if not positions or lines[positions[0]].role == ARTICLE:
        return positions
    headings = [
        (i, following) for i, following in pairwise(positions) if lines[i].is_heading
    ]
    first, last = (
        headings[0]
        if headings
        else [max(positions, key=lambda i: len(lines[i].text))] * 2
    )
    min_length = (_SHARE_WITH_TITLE if headings else _SHARE_WITHOUT_TITLE) * _size(
        lines, positions
    )

    # Depth of the lowest common ancestor of each line and the anchor lines `first` and `last`.
    lca_depths = np.array([line.joint for line in lines] + [0])
    before = np.minimum.accumulate(lca_depths[first:0:-1])[::-1]
    after = np.minimum.accumulate(lca_depths[first + 1 :])
    depths = np.concatenate([before, [lca_depths[first : first + 2].max()], after])
    depths = np.minimum(depths, depths[last])[positions]

    deepest_first = np.argsort(-depths, kind="stable")
    cumulative_lengths = np.cumsum(
        [len(lines[positions[i]].text) for i in deepest_first]
    )
    min_depth = depths[deepest_first[cumulative_lengths.searchsorted(min_length)]]
    path_ids = {
        lines[i].place for i, depth in zip(positions, depths) if depth >= min_depth
    }
    return [i for i in positions if lines[i].place in path_ids]


def _range_boundaries(
    pages_df: DataFrame, num_ranges: int, num_neighbours: int
) -> list[list[tuple]]:
    """Range-partition by URL and return the first and last few distinct URLs of each range."""

    def find_boundaries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, tail = [], deque(maxlen=num_neighbours + 1)
        for _, url_group in groupby(rows(batches), itemgetter(1, 2)):
            (head if len(head) <= num_neighbours else tail).append(next(url_group))
        return to_record_batches([*head, *tail], _BOUNDARY_SCHEMA)

    sorted_df = (
        pages_df.select(_SORT_KEYS)
        .repartitionByRange(num_ranges, *_SORT_KEYS)
        .sortWithinPartitions(_SORT_KEYS)
    )
    ranges_df = sorted_df.select(F.spark_partition_id().alias("range"), *_SORT_KEYS)
    boundaries = sorted(
        ranges_df.mapInArrow(
            find_boundaries, from_arrow_schema(_BOUNDARY_SCHEMA)
        ).collect()
    )
    return [
        [row[1:] for row in group] for _, group in groupby(boundaries, itemgetter(0))
    ]


def _boundary_target_ranges(
    boundaries: list[list[tuple]], num_neighbours: int
) -> dict[tuple, list[int]]:
    """Map the first page of each URL at or near a boundary to the ranges that need its hashes."""
    all_keys = [key for range_keys in boundaries for key in range_keys]
    url_keys = [next(url_group) for _, url_group in groupby(all_keys, itemgetter(0, 1))]
    target_ranges = defaultdict(list)
    for range_id, range_keys in enumerate(boundaries):
        first, last = (
            bisect_left(url_keys, key[:2]) for key in (range_keys[0], range_keys[-1])
        )
        for page_key in (
            url_keys[max(0, first - num_neighbours) : first + 1]
            + url_keys[last + 1 : last + 1 + num_neighbours]
        ):
            target_ranges[page_key].append(range_id)
    return dict(target_ranges)


def _assign_to_ranges(
    pages: Iterable[tuple], range_starts: list[tuple], target_ranges: dict
) -> Iterator[tuple]:
    """Yield each page's lines for its own range, and its hashes for all that may need them."""
    for page in pages:
        key, (page_id, url, html) = page[:3], page[3:]
        lines, page_range = text_lines(html or ""), bisect_right(range_starts, key) - 1
        metadata = np.array(
            [line[1:] for line in lines], _LINE_METADATA_DTYPE.base
        ).tobytes()
        yield page_range, *key, True, page_id, url, "\n".join(
            line.text for line in lines
        ).encode(), metadata
        if key[0]:
            hashes = np.array(_hash_lines(lines), np.uint64).tobytes()
            for range_id in {page_range, *target_ranges.get(key, ())}:
                yield range_id, *key, False, page_id, None, hashes, None


def _extract_range(range_rows: Iterable[tuple], num_neighbours: int) -> Iterator[tuple]:
    """Diff each page in a range against its neighbours. Hash rows must precede page rows."""
    known_urls, known_pages = [], []
    for _, host, location, _, is_page, page_id, url, content, metadata in range_rows:
        if not is_page:
            if known_urls[-1:] != [(host, location)]:
                known_urls.append((host, location))
                known_pages.append((page_id, content))
            continue
        index = bisect_left(known_urls, (host, location))
        window = range(
            max(0, index - num_neighbours),
            min(len(known_urls), index + num_neighbours + 1),
        )
        candidates = [
            i
            for i in window
            if i != index and known_urls[i][0] == host and known_pages[i][1]
        ]
        candidates.sort(
            key=lambda i: (
                -len(commonprefix([location, known_urls[i][1]])),
                abs(i - index),
            )
        )
        neighbours = [
            np.frombuffer(known_pages[i][1], np.uint64).tolist()
            for i in candidates[:num_neighbours]
        ]

        line_records = zip(
            content.decode().split("\n"),
            np.frombuffer(metadata, _LINE_METADATA_DTYPE).tolist(),
        )
        lines = [Line(text, *fields) for text, fields in line_records]
        shared = template_lines(lines, neighbours)
        main_lines = [
            lines[i].text
            for i in article_lines(lines, _content_positions(lines) - shared)
        ]
        partner_id = known_pages[candidates[0]][0] if candidates else None
        removed_counts = len(shared), len(lines) - len(shared) - len(main_lines)
        yield page_id, url, "\n\n".join(main_lines), partner_id, *removed_counts


def extract_main_text(
    pages_df: DataFrame,
    num_neighbours: int = NEIGHBOURS,
    pages_per_range: int = PAGES_PER_RANGE,
    page_id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return `page_id`, `url` and the main `text` (blocks joined by blank lines) for every row.

    A page's neighbours are the `num_neighbours` URLs on its host that share the longest path and
    query prefix with it. `partner_id` is the nearest, `lines_shared` counts the lines removed as
    shared with neighbours, and `lines_marked` counts those removed based on markup alone.

    Pages with the same URL are never each other's neighbours, and one of them represents that URL
    as a neighbour of other pages. A page without neighbours, such as one with a null or malformed
    URL, falls back to markup only. Null HTML gives empty text, and long pages are not truncated.
    Duplicate rows are preserved. Other columns are ignored, and empty input returns no rows.
    """
    spark = pages_df.sparkSession
    url = F.make_valid_utf8(url_col)
    keyed_df = pages_df.select(
        urls.host(url).alias("host"),
        F.concat(urls.path(url), urls.query(url)).alias("location"),
        F.coalesce(F.col(page_id_col).cast("long"), F.lit(-1)).alias("tie"),
        F.col(page_id_col).cast("long").alias("page_id"),
        url.alias("url"),
        F.make_valid_utf8(html_col).alias("html"),
    )
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_ranges = min(
        MAX_RANGES,
        max(shuffle_partitions, math.ceil(pages_df.count() / pages_per_range)),
    )
    boundaries = _range_boundaries(keyed_df, num_ranges, num_neighbours)
    range_starts = [keys[0] for keys in boundaries]
    target_ranges = _boundary_target_ranges(boundaries, num_neighbours)

    def assign_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return to_record_batches(
            _assign_to_ranges(rows(batches), range_starts, target_ranges),
            _PARTITIONED_SCHEMA,
        )

    def extract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, range_rows in groupby(rows(batches), itemgetter(0)):
            yield from to_record_batches(
                _extract_range(range_rows, num_neighbours), _EXTRACTED_SCHEMA
            )

    return (
        keyed_df.mapInArrow(assign_ranges, from_arrow_schema(_PARTITIONED_SCHEMA))
        .repartitionById(max(1, len(range_starts)), "range")
        .sortWithinPartitions("range", "is_page", *_SORT_KEYS, "content")
        .mapInArrow(extract_partition, from_arrow_schema(_EXTRACTED_SCHEMA))
    )
