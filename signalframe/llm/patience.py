"""Align two word sequences using the patience diff algorithm."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence
from itertools import pairwise

Pair = tuple[int, int]


def align(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[Pair]:
    """Return the index pairs of matching words, in increasing order in both sequences.

    Words that occur exactly once in each sequence are anchors. Their longest increasing subsequence is kept, and the
    gaps around them are aligned the same way, since more words become unique within a smaller range.
    """
    pairs = []
    gaps = [(range(len(text)), range(len(template)))]
    while gaps:
        left, right = gaps.pop()
        anchors = longest_increasing_subsequence(
            _find_anchors(text, left, template, right)
        )
        if anchors:
            pairs += anchors
            boundaries = [
                (left.start - 1, right.start - 1),
                *anchors,
                (left.stop, right.stop),
            ]
            new_gaps = (
                (range(a + 1, b), range(c + 1, d))
                for (a, c), (b, d) in pairwise(boundaries)
            )
            gaps += filter(all, new_gaps)
    return sorted(pairs)


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return a longest subsequence of pairs with strictly increasing second elements, using patience sorting."""
    pile_tops, pile_nodes = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        pile_nodes[pile : pile + 1] = [(pair, pile_nodes[pile - 1] if pile else None)]
    subsequence = []
    node = pile_nodes[-1] if pile_nodes else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def _find_anchors(
    text: Sequence[Hashable], left: range, template: Sequence[Hashable], right: range
) -> list[Pair]:
    """Match words that occur once in each range, falling back to the first occurrences of the template's first shared word."""
    text_counts = Counter(text[left.start : left.stop])
    template_counts = Counter(template[right.start : right.stop])
    indexed_words = ((template[index], index) for index in right)
    unique_indices = {
        word: index
        for word, index in indexed_words
        if template_counts[word] == text_counts[word] == 1
    }
    if unique_indices:
        return [
            (index, unique_indices[text[index]])
            for index in left
            if text[index] in unique_indices
        ]
    shared_index = next(
        (index for index in right if template[index] in text_counts), None
    )
    return (
        []
        if shared_index is None
        else [(text.index(template[shared_index], left.start), shared_index)]
    )
