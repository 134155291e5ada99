"""Suffix arrays by linear grouping.

Every suffix begins with a longest Lyndon word, one that is smaller than all its own suffixes. The
suffixes are put into groups by that word. Groups take their turn from the greatest down: each moves
the suffixes that its members point to as their previous smaller suffix above the others of their
group. Then the suffixes are written out from the smallest up; each brings those whose Lyndon word
ends where it begins to the front of their group. Nothing is renamed or sorted again.
"""

from __future__ import annotations

#: Stands between the texts of a collection and sorts before every character.
BREAK = "\0"


def smaller_suffixes(text: str) -> tuple[list[int], list[int]]:
    """For each suffix the next smaller one, and the previous smaller one or -1. No Lyndon word
    reaches past a ``BREAK``."""
    n = len(text)
    after, before, words = [0] * n, [-1] * n, [""] * n
    for i in range(n - 1, -1, -1):
        word, j = text[i], i + 1
        while j < n and word < words[j] and text[j] != BREAK:
            word += words[j]
            before[j] = i
            j = after[j]
        after[i], words[i] = j, word
    return after, before


def lyndon_groups(text: str, before: list[int]) -> tuple[list[int], list[int]]:
    """The group of each suffix, and where each group starts in the suffix array."""
    # Each break is a character of its own, the last one the smallest, so that no two texts run on alike.
    characters = [i for i in range(len(text) - 1, -1, -1) if text[i] == BREAK] if BREAK in text else []
    characters += sorted(set(text) - {BREAK})
    number = {c: g for g, c in enumerate(characters)}
    group = [number[i if c == BREAK else c] for i, c in enumerate(text)]
    members: list[set[int]] = [set() for _ in characters]
    for i, g in enumerate(group):
        members[g].add(i)
    below, above = list(range(-1, len(characters) - 1)), list(range(1, len(characters) + 1))
    now = len(characters) - 1
    end = above[now] = -1
    while now != end:
        if len(members[now]) == 1:
            p = before[next(iter(members[now]))]
            moves = [(-1, group[p], [p])] if p >= 0 else []
        else:
            times: dict[int, int] = {}
            for s in members[now]:
                if (p := before[s]) >= 0:
                    times[p] = times.get(p, 0) + 1
            moved: dict[tuple[int, int], list[int]] = {}
            for p, t in times.items():
                moved.setdefault((-t, group[p]), []).append(p)
            moves = [(*k, moved[k]) for k in sorted(moved)]
        # A word that goes on with more of this group's words is greater, so it is put higher.
        for _, old, some in moves:
            if len(some) == len(members[old]):  # nothing stays below
                continue
            new, up = len(members), above[old]
            members[old].difference_update(some)
            members.append(set(some))
            below.append(old)
            above.append(up)
            above[old] = new
            if up != end:
                below[up] = new
            for p in some:
                group[p] = new
        now = below[now]
    starts, at, now = [0] * len(members), 0, 0
    while now != end:
        starts[now] = at
        at += len(members[now])
        now = above[now]
    return group, starts


def suffix_array(text: str) -> list[int]:
    """The starts of all suffixes in their order. Suffixes that are equal up to a ``BREAK`` may come
    in any order."""
    if not text:
        return []
    after, before = smaller_suffixes(text)
    group, front = lyndon_groups(text, before)
    out = [0] * len(text)
    for i in range(-1, len(text)):
        v = out[i] if i >= 0 else len(text)
        t = v - 1
        while t >= 0 and after[t] == v:
            g = group[t]
            out[front[g]] = t
            front[g] += 1
            t = before[t]
    return out
