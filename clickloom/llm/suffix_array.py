"""Linear-time suffix array construction by greedy grouping (Baier, "Linear-time suffix sorting: a new approach").

The first phase refines groups of suffixes until each group shares the same longest Lyndon prefix. The second phase
sorts within each group by following previous-smaller pointers. The algorithm needs no alphabet renaming or recursion.
"""

import numpy as np


def build_suffix_array(text: bytes) -> np.ndarray:
    """Return the start offsets of all suffixes of the text, in lexicographic order."""
    group_ids, prev_smaller = _group_by_lyndon_prefix(text)
    # Index 0 is reserved for the empty suffix. Each group is filled from its first slot onwards.
    suffix_array = [len(text)] * len(group_ids)
    next_slot = list(range(len(group_ids)))
    for suffix in suffix_array:
        start = suffix - 1
        while group_id := group_ids[start]:
            suffix_array[next_slot[group_id]] = start
            next_slot[group_id] += 1
            group_ids[start] = 0
            start = prev_smaller[start]
    return np.array(suffix_array[1:], np.int64)


def _group_by_lyndon_prefix(text: bytes) -> tuple[list[int], list[int]]:
    """Return each suffix's group id and a pointer to the nearest preceding suffix in a lower group.

    A group's id is its first index in the suffix array. The empty suffix comes last and is in group 0, so the null
    pointer -1 also terminates every traversal.
    """
    byte_values = np.frombuffer(text, np.uint8)
    counts = np.bincount(byte_values, minlength=256)
    bucket_starts = np.cumsum(counts) - counts + 1
    by_first_byte = np.argsort(byte_values, kind="stable")
    group_ids = [*bucket_starts[byte_values].tolist(), 0]
    prev_smaller = [-1] * len(group_ids)
    sizes = [0] * len(group_ids)
    group_members = [None] * len(group_ids)
    for group_id, count in zip(
        bucket_starts[counts > 0].tolist(), counts[counts > 0].tolist()
    ):
        sizes[group_id], group_members[group_id] = (
            count,
            by_first_byte[group_id - 1 : group_id - 1 + count].tolist(),
        )

    for group_id in range(len(text), 0, -1):
        members = group_members.pop()
        if members is None:
            continue
        in_degrees = {}
        for start in members:
            # Skip stale entries: member lists still contain suffixes that have since moved to higher groups.
            if group_ids[start] == group_id:
                predecessor = start - 1
                while group_ids[predecessor] >= group_id:
                    predecessor = prev_smaller[predecessor]
                prev_smaller[start] = predecessor
                in_degrees[predecessor] = in_degrees.get(predecessor, 0) + 1
        in_degrees.pop(-1, None)
        # Each incoming pointer extends a prefix by this group's prefix, so the highest in-degree sorts highest.
        subgroups = {}
        for start, in_degree in in_degrees.items():
            subgroups.setdefault((-in_degree, group_ids[start]), []).append(start)
        for (_, old_id), subgroup in sorted(subgroups.items()):
            sizes[old_id] -= len(subgroup)
            new_id = old_id + sizes[old_id]
            sizes[new_id], group_members[new_id] = len(subgroup), subgroup
            for start in subgroup:
                group_ids[start] = new_id
    return group_ids, prev_smaller
