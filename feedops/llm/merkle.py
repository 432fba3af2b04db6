"""Fingerprint texts with Merkle trees: equal roots mean equal texts, and differing subtrees locate the edits.

Each text is split into sections, paragraphs (one per line) and sentences. A section ends at a blank line, before
a heading, or at a content-defined boundary chosen by the paragraph's hash. Content-defined chunking keeps sections
short in unstructured text and prevents an insertion from shifting the boundaries of other sections.

Trees are ordinary columns. Store them alongside the documents, group by `root` to find duplicates, and compare two
crawls by joining their trees on the document key; the old texts are not required.
"""

import re
import struct
from collections import Counter
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import from_arrow_type

# Node header: digest, text size in bytes, and serialized size of the descendants, which directly follow the header.
_NODE_FORMAT = "<16sII"
_NODE_BYTES = struct.calcsize(_NODE_FORMAT)

# Matches up to and including a full stop, exclamation mark, question mark or ideographic full stop.
_SENTENCE_PATTERN = re.compile(
    rb"(?s)(?=.)(?:[^.!?\xe3]++|\xe3(?!\x80\x82))*+(?:[.!?]++|\xe3\x80\x82)?\s*+"
)
_PARAGRAPHS_PER_SECTION = 8

_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_EDIT_TYPE = pa.struct(
    {"likeness": pa.float64(), "removed": _SPANS_TYPE, "added": _SPANS_TYPE}
)


def build_merkle_tree(text: Column) -> Column:
    """Return a struct of the text's hex `root` digest and serialized tree `nodes`. Null text is treated as empty."""

    @arrow_udf("root string, nodes binary")
    def build(texts: pa.Array) -> pa.Array:
        trees = [
            _build_tree(data.as_py() or b"") for data in texts.cast(pa.large_binary())
        ]
        roots = pa.array([tree[:16].hex() for tree in trees], pa.string())
        return pa.StructArray.from_arrays(
            [roots, pa.array(trees, pa.binary())], ["root", "nodes"]
        )

    return build(text)


def compare_trees(old_tree: Column, new_tree: Column) -> Column:
    """Return a struct of the byte ranges `removed` from the old text and `added` to the new one, plus `likeness`.

    `likeness` is the fraction of both texts' bytes outside these ranges, or 1 if both are empty. Moved text changes
    the root but is not reported as an edit. A null tree is treated as the tree of an empty text.
    """

    @arrow_udf(from_arrow_type(_EDIT_TYPE))
    def compare(old_trees: pa.Array, new_trees: pa.Array) -> pa.Array:
        empty_tree = _build_tree(b"")
        return pa.array(
            [
                _diff_trees(old.as_py() or empty_tree, new.as_py() or empty_tree)
                for old, new in zip(old_trees, new_trees)
            ],
            _EDIT_TYPE,
        )

    return compare(old_tree["nodes"], new_tree["nodes"])


def compare_versions(text: Column, *versions: Column) -> Column:
    """Return a struct of the text's `root` and a `versions` array with each version's `root` and `edit` (its diff).

    Combines `build_merkle_tree` and `compare_trees` in one pass, for when the trees do not need to be stored.
    """
    result_type = pa.struct(
        {
            "root": pa.string(),
            "versions": pa.list_(pa.struct({"root": pa.string(), "edit": _EDIT_TYPE})),
        }
    )

    @arrow_udf(from_arrow_type(result_type))
    def compare(*columns: pa.Array) -> pa.Array:
        results = []
        for texts in zip(*(column.cast(pa.large_binary()) for column in columns)):
            base_tree, *version_trees = (
                _build_tree(data.as_py() or b"") for data in texts
            )
            results.append(
                (
                    base_tree[:16].hex(),
                    [
                        (tree[:16].hex(), _diff_trees(base_tree, tree))
                        for tree in version_trees
                    ],
                )
            )
        return pa.array(results, result_type)

    return compare(text, *versions)


def locate_edits(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Diff two tables of `doc_id` and `tree`, returning the `compare_trees` fields for documents whose root changed.

    A document missing from one side is compared with an empty text. Rows are deduplicated by `doc_id`, keeping the
    greatest root, and null ids are dropped. Other columns are ignored, and empty input produces empty output.
    """
    old_df, new_df = (
        trees_df.where(col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("tree").alias(name))
        for name, trees_df in (("old", old_df), ("new", new_df))
    )
    return (
        old_df.join(new_df, "doc_id", "full")
        .where(~col("old.root").eqNullSafe(col("new.root")))
        .select("doc_id", compare_trees(col("old"), col("new")).alias("edit"))
        .select("doc_id", "edit.*")
    )


def _build_tree(data: bytes) -> bytes:
    sections, is_section_boundary = [], True
    for line in data.splitlines(keepends=True):
        if is_section_boundary or line.startswith(b"#"):
            sections.append([])
        leaves = [
            struct.pack(
                _NODE_FORMAT,
                blake2b(sentence, digest_size=16).digest(),
                len(sentence),
                0,
            )
            for sentence in _SENTENCE_PATTERN.findall(line)
        ]
        paragraph = _build_parent_node(leaves)
        sections[-1].append(paragraph)
        is_section_boundary = (
            line.isspace() or paragraph[0] % _PARAGRAPHS_PER_SECTION == 0
        )
    return _build_parent_node(
        [_build_parent_node(paragraphs) for paragraphs in sections]
    )


def _build_parent_node(children: list[bytes]) -> bytes:
    headers = b"".join([child[:_NODE_BYTES] for child in children])
    descendants = b"".join(children)
    text_size = sum([size for _, size, _ in struct.iter_unpack(_NODE_FORMAT, headers)])
    # Domain separation: hash internal nodes differently from leaves so that no text can forge an internal node.
    digest = blake2b(headers, digest_size=16, person=b"branch").digest()
    return struct.pack(_NODE_FORMAT, digest, text_size, len(descendants)) + descendants


def _diff_trees(old_tree: bytes, new_tree: bytes) -> tuple[float, list, list]:
    """Diff two trees level by level from the roots, descending only into unmatched nodes."""
    old, new = _parse_nodes(old_tree, 0), _parse_nodes(new_tree, 0)
    total_bytes = sum(end for _, _, end, _ in old + new)
    for _level in ("sections", "paragraphs", "sentences"):
        old, new = (
            [
                child
                for _, start, _, descendants in nodes
                for child in _parse_nodes(descendants, start)
            ]
            for nodes in (
                _find_unmatched_nodes(old, new),
                _find_unmatched_nodes(new, old),
            )
        )
    removed = _to_byte_ranges(_find_unmatched_nodes(old, new))
    added = _to_byte_ranges(_find_unmatched_nodes(new, old))
    return (
        1 - sum(end - start for start, end in removed + added) / max(total_bytes, 1),
        removed,
        added,
    )


def _parse_nodes(
    siblings: bytes, text_offset: int
) -> list[tuple[bytes, int, int, bytes]]:
    """Parse sibling nodes into (digest, start, end, descendants), with byte ranges starting at `text_offset`."""
    nodes, cursor = [], 0
    while cursor < len(siblings):
        digest, text_size, descendants_size = struct.unpack_from(
            _NODE_FORMAT, siblings, cursor
        )
        cursor = cursor + _NODE_BYTES + descendants_size
        text_offset = text_offset + text_size
        nodes.append(
            (
                digest,
                text_offset - text_size,
                text_offset,
                siblings[cursor - descendants_size : cursor],
            )
        )
    return nodes


def _find_unmatched_nodes(nodes: list[tuple], other_nodes: list[tuple]) -> list[tuple]:
    """Return the multiset difference by digest. Matches are one-to-one, so a duplicated paragraph counts as an edit."""
    digest_counts = Counter([other[0] for other in other_nodes])
    unmatched = []
    for node in nodes:
        if digest_counts.get(node[0]):
            digest_counts[node[0]] -= 1
        else:
            unmatched.append(node)
    return unmatched


def _to_byte_ranges(nodes: list[tuple]) -> list[tuple[int, int]]:
    ranges = []
    for _, start, end, _ in nodes:
        ranges.append(
            (ranges.pop()[0] if ranges and ranges[-1][1] == start else start, end)
        )
    return ranges
