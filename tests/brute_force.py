"""Pure Python reference implementations of the distributed algorithms."""

from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable
from itertools import combinations


def group_by_key(pairs: Iterable[tuple]) -> dict[Hashable, set]:
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return groups


def components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> set[frozenset]:
    component_of = {node: {node} for node in nodes}
    for a, b in edges:
        if component_of[a] is not component_of[b]:
            component_of[a] |= component_of[b]
            component_of.update(dict.fromkeys(component_of[b], component_of[a]))
    return set(map(frozenset, component_of.values()))


def is_one_edit_apart(a: str, b: str) -> bool:
    shorter, longer = sorted((a, b), key=len)
    if len(shorter) == len(longer):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:index] + longer[index + 1 :] == shorter for index in range(len(longer))
    )


def frequent_itemsets(baskets: list[set], needed: int) -> dict[tuple, int]:
    """Mine itemsets of two or more items found in at least ``needed`` baskets, level by level."""
    baskets_by_item = group_by_key(
        (item, basket_id) for basket_id, items in enumerate(baskets) for item in items
    )
    support_counts, level = {}, {
        (item,): basket_ids for item, basket_ids in baskets_by_item.items()
    }
    while level:
        level = {
            (*items, item): common_ids
            for items, basket_ids in level.items()
            for item in baskets_by_item
            if item > items[-1]
            and len(common_ids := basket_ids & baskets_by_item[item]) >= needed
        }
        support_counts |= {
            items: len(basket_ids) for items, basket_ids in level.items()
        }
    return support_counts


def area_under_roc(labels_and_scores: Iterable[tuple[bool, float]]) -> float:
    counts = Counter(labels_and_scores)
    concordant_pairs = total_pairs = 0
    for (a, a_count), (b, b_count) in combinations(sorted(counts.items()), 2):
        if a[0] != b[0]:
            total_pairs += a_count * b_count
            concordant_pairs += a_count * b_count * ((b[1] > a[1]) + (b[1] == a[1]) / 2)
    return concordant_pairs / total_pairs
