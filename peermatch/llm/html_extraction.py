"""Main text extraction from HTML pages using per-host wrapper induction.

Each page's DOM tree is aligned with that of one peer by simple tree matching (Yang 1991). Text that is
identical in aligned nodes is constant; the rest is variable. A host's wrapper records what nearly all of
its page pairs agree on: the constant blocks (the template) and the path of the variable text (the slot).

Rotating ads, comments and teasers also vary, so alignment cannot distinguish them from article text. They
are filtered out beforehand where the markup identifies them. Induction shuffles only page outlines, in
small groups regardless of host size.
"""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Collection

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peermatch.llm.documents import null_to_empty
from peermatch.llm.dom import Block, Node, extract_text_blocks
from peermatch.llm.url_filter import url_host
from peermatch.operators.joins import join_lookup, hash_slice_id
from peermatch.session import parallelism
from peermatch.storage.scratch import stage, staged_result

# (node label, character count by block fingerprint, child outlines)
Outline = tuple[str, dict[str, int], list["Outline"]]

ROOT = "/"
# Approximate number of pages from one host that a single task aligns in a ring.
PEER_GROUP_PAGES = 32
# Tree matching is quadratic, so blocks of nodes beyond this limit are assigned to an ancestor.
MAX_OUTLINE_NODES = 400
# Minimum fraction of a host's page pairs that must agree, and of the variable text that its slot must contain.
AGREEMENT, SLOT_SHARE = 0.8, 0.8
# Minimum page pairs needed to treat text in an article as template, since a few articles may share a passage by chance.
MIN_PAIRS_TO_TRIM_ARTICLE = 8


@staged_result
def induce_wrappers(pages: DataFrame) -> DataFrame:
    """Return each `host` with its content `slot` path, `template` fingerprints and `n_pairs`.

    All (`url`, `html`) rows are used. A host needs at least two pages with different text to get a wrapper.
    """
    host_pages = pages.select(
        url_host(F.col("url")).alias("host"), null_to_empty("html").alias("html")
    ).filter("host != ''")
    page_counts = host_pages.groupBy("host").count()
    outlines = host_pages.select(
        "host", F.udf(outline, "string", useArrow=True)("html").alias("outline")
    )
    peer_group = hash_slice_id(
        ["outline"], F.ceil(F.col("count") / PEER_GROUP_PAGES)
    ).alias("peers")
    hash_sorted_outlines = F.sort_array(
        F.collect_list(F.struct(F.hash("outline"), "outline"))
    )["outline"]
    votes = stage(
        join_lookup(outlines, page_counts, ["host"], ["outline"], key_size="count")
        .select("host", peer_group, "outline")
        .distinct()
        .repartition(parallelism(pages.sparkSession), "host", "peers")
        .groupBy("host", "peers")
        .agg(hash_sorted_outlines.alias("outlines"))
        .select(
            "host",
            F.explode(
                F.udf(_count_alignment_votes, "map<string, long>", useArrow=True)(
                    "outlines"
                )
            ).alias("mark", "n"),
        )
        .groupBy("host", "mark")
        .agg(F.sum("n").alias("n"))
    )
    # Every pair votes for the root, so its vote count equals the number of pairs.
    pair_counts = votes.filter(F.col("mark") == ROOT).select(
        "host", F.col("n").alias("n_pairs")
    )
    consensus = join_lookup(votes, pair_counts, ["host"], ["mark"]).filter(
        F.col("n") >= AGREEMENT * F.col("n_pairs")
    )
    vote_key = F.col("mark")
    is_path = F.col("mark").startswith(ROOT)
    return consensus.groupBy("host", "n_pairs").agg(
        F.max(F.when(is_path, vote_key)).alias("slot"),
        F.sort_array(F.collect_list(F.when(~is_path, vote_key))).alias("template"),
    )


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return the main `text` and its length `n_chars` for each (`page_id`, `url`, `html`) row.

    Text blocks are separated by a blank line. If `wrappers` is omitted, it is induced from `pages`. Pages
    with a null URL or no wrapper for their host are extracted using only their own markup. Null or empty
    HTML yields empty text. IDs are passed through, duplicate rows get identical results, and other columns
    are ignored.
    """
    wrapper_cols = ["slot", "template", "n_pairs"]
    wrappers = (induce_wrappers(pages) if wrappers is None else wrappers).select(
        "host", *wrapper_cols
    )
    host_pages = pages.select(
        "page_id",
        "url",
        url_host(F.col("url")).alias("host"),
        null_to_empty("html").alias("html"),
    )
    text = F.udf(main_text, "string", useArrow=True)("html", *wrapper_cols).alias(
        "text"
    )
    texts = join_lookup(
        host_pages, wrappers, ["host"], ["page_id", "url"], "left"
    ).select("page_id", "url", text)
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def outline(page: str) -> str:
    """Return the `Outline` of the page's text-bearing nodes and their ancestors, serialized as JSON."""
    blocks = extract_text_blocks(page)
    if not blocks:
        return json.dumps(("", {}, []))
    nodes_with_text = {
        ancestor
        for node in {block.node for block in blocks}
        for ancestor in node.lineage
    }
    bfs_nodes = [blocks[0].node.lineage[0]]
    for node in bfs_nodes:
        bfs_nodes += [child for child in node.children if child in nodes_with_text]
    lengths: dict[Node, dict[str, int]] = {
        node: defaultdict(int) for node in bfs_nodes[:MAX_OUTLINE_NODES]
    }
    for block in blocks:
        outline_node = next(
            node for node in reversed(block.node.lineage) if node in lengths
        )
        lengths[outline_node][_fingerprint(block)] += (
            0 if block.is_link else len(block.text)
        )

    def build_outline(node: Node) -> Outline:
        return (
            node.label,
            lengths[node],
            [build_outline(child) for child in node.children if child in lengths],
        )

    return json.dumps(build_outline(bfs_nodes[0]), separators=(",", ":"))


def simple_tree_matching(
    left: Outline, right: Outline
) -> list[tuple[Outline, Outline]]:
    """Return a maximum matching of same-label nodes that preserves parent-child relationships and sibling order."""
    if left[0] != right[0]:
        return []
    prev_row: list[list[tuple[Outline, Outline]]] = [[]] * (len(right[2]) + 1)
    for left_child in left[2]:
        row = [prev_row[0]]
        for j, right_child in enumerate(right[2]):
            best = max(row[j], prev_row[j + 1], key=len)
            child_matches = simple_tree_matching(left_child, right_child)
            row.append(
                prev_row[j] + child_matches
                if len(prev_row[j]) + len(child_matches) > len(best)
                else best
            )
        prev_row = row
    return [(left, right), *prev_row[-1]]


def main_text(
    page: str,
    slot: str | None = None,
    template: Collection[str] | None = None,
    n_pairs: int | None = None,
) -> str:
    """Apply a wrapper to a page and return the headline and content slot text, excluding template blocks."""
    blocks, template = extract_text_blocks(page), set(template or ())
    boilerplate = (
        {block for block in blocks if _fingerprint(block) in template}
        if template
        else set()
    )
    fitted_slot, is_article = _fit_slot_to_page(blocks, slot)
    content_blocks = [
        block for block in blocks if block.node.path.startswith(fitted_slot)
    ]
    # Constant text within the content counts as boilerplate only if it makes up at most half of it. Otherwise
    # the page is a near-duplicate of its peers, and the shared text is the article itself.
    variable_paths = {
        block.node.path for block in content_blocks if block not in boilerplate
    }
    is_all_content = is_article or fitted_slot == slot and not variable_paths
    shared_blocks = {
        block
        for block in content_blocks
        if block in boilerplate
        and (is_all_content or block.node.path in variable_paths)
    }
    can_trim = not is_article or (n_pairs or 0) >= MIN_PAIRS_TO_TRIM_ARTICLE
    if not can_trim or 2 * _total_text_length(shared_blocks) > _total_text_length(
        content_blocks
    ):
        boilerplate -= shared_blocks
    if not is_article:
        content_blocks = [
            b
            for b in blocks
            if b.node.tag == "h1"
            or b.node.path.startswith(fitted_slot)
            and not b.is_link
        ]
    return "\n\n".join(
        block.text for block in content_blocks if block not in boilerplate
    )


def _fit_slot_to_page(blocks: list[Block], slot: str | None) -> tuple[str, bool]:
    """Adjust the wrapper's slot to the page's <article> or <main> element if that element contains enough text.

    Returns the slot path and whether it is an <article>. Falls back to the whole page if the slot is missing.
    """
    non_link_blocks = [block for block in blocks if not block.is_link]
    slot_blocks = [
        block for block in non_link_blocks if slot and block.node.path.startswith(slot)
    ]
    for tag in ("article", "main"):
        lengths: Counter[str] = Counter()
        for block in blocks:
            if landmark := block.node.enclosing(tag):
                lengths[landmark.path] += len(block.text)
        for path, length in lengths.most_common(1):
            is_less_specific = tag == "main" and slot_blocks and slot.startswith(path)
            if (
                2 * length >= _total_text_length(slot_blocks or non_link_blocks)
                and not is_less_specific
            ):
                return path, tag == "article"
    return slot if slot_blocks else ROOT, False


def _count_alignment_votes(outlines: list[str]) -> dict[str, int]:
    """Align each page with the next and count the pairs voting for each constant block and candidate slot path."""
    pages = [page for page in map(json.loads, outlines) if page[1] or page[2]]
    votes: Counter[str] = Counter()
    for page, peer in zip(pages, pages[1:] + pages[:1]):
        constant_fingerprints = {
            fp
            for left, right in simple_tree_matching(page, peer)
            for fp in left[1]
            if fp in right[1]
        }
        length_by_path: Counter[str] = Counter()
        if total := _accumulate_varying_text(
            page, ROOT, constant_fingerprints, length_by_path
        ):
            votes.update(
                [
                    *constant_fingerprints,
                    *(
                        path
                        for path, length in length_by_path.items()
                        if length >= SLOT_SHARE * total
                    ),
                ]
            )
    return dict(votes)


def _accumulate_varying_text(
    node: Outline,
    path: str,
    constant_fingerprints: set[str],
    length_by_path: Counter[str],
) -> int:
    _, lengths, children = node
    total = sum(
        length for fp, length in lengths.items() if fp not in constant_fingerprints
    )
    total += sum(
        _accumulate_varying_text(
            child, f"{path}{child[0]}/", constant_fingerprints, length_by_path
        )
        for child in children
    )
    # Leaf nodes such as paragraphs cannot form a slot, as that would exclude the headings and lists between them.
    if children or path == ROOT:
        length_by_path[path] += total
    return total


def _fingerprint(block: Block) -> str:
    return xxhash.xxh3_64_hexdigest(f"{block.node.path}{block.text}".encode())


def _total_text_length(blocks: Collection[Block]) -> int:
    return sum(len(block.text) for block in blocks)
