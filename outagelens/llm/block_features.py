"""Content extraction features for each leaf block, based on its ancestors, text and position.

Element names can mislead: a ``content-sidebar-wrap`` or a form may contain the whole article, so
blocks are never filtered out by name. Every block gets the full feature set, and the model weighs
an element's name against its contents.
"""

import re
from collections import Counter
from collections.abc import Sequence
from functools import cache
from itertools import accumulate

from outagelens.llm.html_blocks import Block, Box

_DIGIT = re.compile(r"\d")
# When locating a page's main content, a text's weight is divided by this factor for each enclosing
# element named as boilerplate, and multiplied by it if the nearest name indicates content.
_NAME_FACTOR = 3
_PARAGRAPH_CHARS = 100


def classify_zones(blocks: Sequence[Block]) -> list[str]:
    """Label each block with a zone based on its nearest named element.

    The label is ``furniture`` (boilerplate), ``article``, ``content``, ``mixed`` if the name
    indicates both boilerplate and content, or otherwise the empty string.
    """

    def classify_zone(box: Box) -> str:
        if box.name.word:
            return "mixed" if box.name.is_content else "furniture"
        return (
            "article" if "article" in box.tags else "content" if box.in_content else ""
        )

    return [classify_zone(block.box) for block in blocks]


def block_features(blocks: Sequence[Block]) -> list[list[str]]:
    """Return the names of the active features for each block of a page."""
    cum_chars = [0, *accumulate(len(block.text) for block in blocks)]
    cum_link_chars = [0, *accumulate(block.link_chars for block in blocks)]
    main_box, title_box = _find_landmarks(blocks)

    def contains(box: Box, landmark: Box | None) -> bool:
        return (
            bool(landmark) and box.first <= landmark.first and landmark.end <= box.end
        )

    def bucket_ratios(box: Box) -> tuple[int, int]:
        num_chars = cum_chars[box.end] - cum_chars[box.first]
        return _quarter_bucket(num_chars, cum_chars[-1]), _quarter_bucket(
            cum_link_chars[box.end] - cum_link_chars[box.first], num_chars
        )

    @cache
    def get_boilerplate_features(box: Box) -> list[str]:
        (text_share, link_density), (keyword, source, _) = bucket_ratios(box), box.name
        prefix = f"around:{contains(box, main_box)}"
        mean_block_chars = (cum_chars[box.end] - cum_chars[box.first]) // (
            box.end - box.first
        )
        is_prose = not link_density and mean_block_chars >= _PARAGRAPH_CHARS
        return [
            f"{prefix} title:{contains(box, title_box)}",
            f"{prefix} share:{text_share}",
            f"{prefix} links:{link_density}",
            f"{prefix} word:{keyword}",
            f"{prefix} {box.tag} by:{source}",
            f"{prefix} {box.tag} by:{source} prose:{is_prose} in core:{box.parent is main_box}",
            f"{prefix} {box.tag} by:{source} opens with:{blocks[box.first].box.tag}",
        ]

    zones = [
        (
            f"{zone} around the core"
            if box.furniture and contains(box.furniture, main_box)
            else zone
        )
        for (_, _, box), zone in zip(blocks, classify_zones(blocks))
    ]
    most_specific_zone = (
        "article" if "article" in zones else "content" if "content" in zones else ""
    )

    features = []
    for position, ((text, link_chars, box), zone) in enumerate(zip(blocks, zones)):
        parent = _get_container(box)
        boilerplate_depth_diff = max(-1, min(box.doubts - main_box.doubts, 2))
        main_relation = _relation_to_landmark(box, position, main_box)
        title_relation = _relation_to_landmark(box, position, title_box)
        ancestor_repeats = max(parent.alike, (parent.parent or parent).alike)
        features.append(
            [
                "block",
                f"zone:{zone}",
                f"zone:{zone} on a page with:{most_specific_zone}",
                f"zone:{zone} aside:{boilerplate_depth_diff}",
                f"tag:{box.tag}",
                f"path:{parent.tag}>{box.tag}",
                f"path:{parent.tag}>{box.tag} by:{parent.name.source * (parent is box.furniture)}",
                f"words:{min((text.count(' ') + 1).bit_length(), 7)}",
                f"links:{_quarter_bucket(link_chars, len(text))}",
                f"sentence:{text[-1] in '.!?'}",
                f"digits:{len(text) < 80 and bool(_DIGIT.search(text))}",
                f"copyright:{'©' in text}",
                f"edge:{position == 0},{position == len(blocks) - 1}",
                f"core:{main_relation}",
                f"core:{main_relation} aside:{boilerplate_depth_diff}",
                f"core:{main_relation} tag:{box.tag} classed:{bool(box.look[1])}",
                f"title:{title_relation}",
                f"title:{title_relation} core:{main_relation} zone:{zone}",
                *map("parent {}:{}".format, ("share", "links"), bucket_ratios(parent)),
                f"siblings alike:{min(box.alike, 3)} tag:{box.tag}",
                f"ancestors alike:{min(ancestor_repeats, 3)} parent:{parent.tag}",
                *[f"in:{tag}" for tag in sorted(box.tags)],
                *(
                    get_boilerplate_features(box.furniture)
                    if box.furniture
                    else ["no furniture"]
                ),
            ]
        )
    return features


def _get_container(box: Box) -> Box:
    """Return a block's own element if it spans several blocks, otherwise its parent (if any)."""
    return box if box.end - box.first > 1 else box.parent or box


def _find_landmarks(blocks: Sequence[Block]) -> tuple[Box | None, Box | None]:
    """Return the main content element and the element headed by the page title.

    The main content element is the one whose children contain the most weighted non-link text.
    """
    text_scores = Counter()
    for text, link_chars, box in blocks:
        weight = _NAME_FACTOR ** (box.name.is_content - box.doubts)
        text_scores[_get_container(box)] += (len(text) - link_chars) * weight
    main_box = max(text_scores, key=text_scores.get, default=None)
    headings = [block.box for block in blocks if block.box.tag == "h1"]
    headings = [
        box
        for box in headings
        if box.first < main_box.end and box.doubts <= main_box.doubts
    ]
    title_box = headings[-1] if headings else None
    while (
        title_box
        and title_box.parent
        and (title_box.end - title_box.first < 2 or title_box.tag == "header")
    ):
        title_box = title_box.parent
    return main_box, title_box


def _relation_to_landmark(box: Box, position: int, landmark: Box | None) -> str:
    if landmark is None:
        return "none"
    if landmark.first <= position < landmark.end:
        return f"inside {min(box.depth - landmark.depth, 3)}"
    return "before" if position < landmark.first else "after"


def _quarter_bucket(part: int, total: int) -> int:
    """Return ``ceil(4 * part / total)``, so that only a ratio of zero falls in bucket 0."""
    return -(-4 * part // total)
