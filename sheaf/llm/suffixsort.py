"""Deep-shallow sorting of suffixes up to a fixed depth."""

from __future__ import annotations

import numpy as np

# Bytes compared by quicksort before what is still equal goes to blind tries.
SHALLOW = 24


def _split(groups: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by group, then key, and the groups that differ in either, numbered anew."""
    order = np.lexsort((keys, groups))
    groups, keys = groups[order], keys[order]
    new = np.r_[False, (groups[1:] != groups[:-1]) | (keys[1:] != keys[:-1])]
    return order, np.cumsum(new)


def sorted_classes(data: np.ndarray, starts: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of ``data`` at ``starts`` by their first ``depth`` bytes.

    Returns the order and, in that order, class numbers: equal for suffixes equal to ``depth``.

    Multikey quicksort takes eight bytes a step as one key and goes on with the groups that are
    still equal, down to SHALLOW bytes. The long common prefixes that are left are ordered by
    blind tries: a group branches at the first byte where any member differs from its first one,
    and only such bytes are sorted by. All groups take each step together.
    """
    order, classes = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    if not len(starts):
        return order, classes
    for at in range(0, SHALLOW, 8):
        key = np.zeros(len(starts), np.uint64)
        for k in range(8):
            key = key << np.uint64(8) | data[starts[order] + at + k].astype(np.uint64)
        step, classes = _split(classes, key)
        order = order[step]
    size = np.bincount(classes)
    deep = np.flatnonzero(size[classes] > 1)
    while len(deep):
        own = classes[deep]
        heads = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
        group = np.cumsum(np.r_[False, own[1:] != own[:-1]])
        texts = data[starts[order[deep]][:, None] + np.arange(SHALLOW, depth)]
        differs = texts != texts[heads][group]
        branch = np.where(differs.any(1), differs.argmax(1), depth)
        branch = np.minimum.reduceat(branch, heads)[group]
        left = branch < depth
        if not left.any():
            break
        deep, branch, texts = deep[left], branch[left], texts[left]
        byte = texts[np.arange(len(deep)), branch]
        step = np.lexsort((byte, classes[deep]))
        order[deep] = order[deep[step]]
        byte, own = byte[step], classes[deep]
        # A branch gets a class between its group's number and the next one.
        new = np.zeros(len(classes), np.int64)
        new[deep[1:]] = (own[1:] == own[:-1]) & (byte[1:] != byte[:-1])
        classes = classes + np.cumsum(new)
        size = np.bincount(classes)
        deep = deep[size[classes[deep]] > 1]
    return order, classes
