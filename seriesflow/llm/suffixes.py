"""Suffix sorting in linear passes, by groups of equal Lyndon prefixes."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np


def suffix_order(text: np.ndarray) -> np.ndarray:
    """The starts of the suffixes of ``text`` in lexicographic order.

    ``text`` holds non-negative integers and ends with its only 0.

    Suffixes begin in groups by first symbol. Groups are visited in descending
    order. Each member points to the nearest earlier suffix of a lower group;
    those pointed at by the members are longer by the members' prefix, and form
    a new group right above their old one, further up the more often they are
    pointed at. In the end a group holds the suffixes that begin with the same
    longest Lyndon word. The order within groups then follows from the suffixes
    behind that word: visiting suffixes in final order, each hands the next
    free place of its group to those whose Lyndon word ends before it.
    """
    size = len(text)
    slots = np.argsort(text, kind="stable")
    counts = np.bincount(text)
    firsts = (np.cumsum(counts) - counts)[text]
    place = np.empty(size, np.int64)
    place[slots] = np.arange(size)
    slots, place, group = slots.tolist(), place.tolist(), firsts.tolist()
    end = [0] * size  # of the group that begins there
    for start, count in zip((np.cumsum(counts) - counts).tolist(), counts.tolist()):
        if count:
            end[start] = start + count
    before = [-1] * size
    top = size
    while top > 0:
        start = group[slots[top - 1]]
        if top - start == 1:  # most groups have one member
            i = slots[start]
            j = i - 1
            while j >= 0 and group[j] >= start:
                j = before[j]
            before[i] = j
            top = start
            if j >= 0:
                old = group[j]
                at = end[old] - 1
                if at > old:
                    here, other = place[j], slots[at]
                    slots[here], place[other] = other, here
                    slots[at], place[j] = j, at
                    group[j], end[at], end[old] = at, at + 1, at
            continue
        targets = []
        for i in sorted(slots[start:top]):
            j = i - 1
            while j >= 0 and group[j] >= start:
                j = before[j]
            before[i] = j
            if j >= 0:
                targets.append(j)
        top = start
        moves = defaultdict(list)
        if len(set(targets)) == len(targets):
            for j in targets:
                moves[0, group[j]].append(j)
        else:
            for j, times in Counter(targets).items():
                moves[-times, group[j]].append(j)
        for (_, old), moved in sorted(moves.items()) if len(moves) > 1 else moves.items():
            last = end[old]
            new = last - len(moved)
            if new == old:
                continue
            at = last
            for j in moved:  # to the end of the old group, which becomes theirs
                at -= 1
                here, other = place[j], slots[at]
                slots[here], place[other] = other, here
                slots[at], place[j] = j, at
                group[j] = new
            end[old], end[new] = new, last
    order = [0] * size
    order[0] = size - 1
    free = list(range(size))  # the next free place of the group that begins there
    group[size - 1] = -1
    for k in range(size):
        j = order[k] - 1
        while j >= 0 and (own := group[j]) >= 0:
            order[free[own]] = j
            free[own] += 1
            group[j] = -1
            j = before[j]
    return np.array(order, np.int64)
