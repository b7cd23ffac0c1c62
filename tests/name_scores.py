"""The name score by its definition, for comparing the library with it."""


def longest_block(a, b):
    """Length and places of the longest text that both hold, earliest in a, then in b."""
    for size in range(min(len(a), len(b)), 0, -1):
        for start in range(len(a) - size + 1):
            there = b.find(a[start:start + size])
            if there >= 0:
                return size, start, there
    return 0, 0, 0


def common(a, b):
    """Characters in the longest common block and in those to its left and right."""
    size, i, j = longest_block(a, b)
    return size and size + common(a[:i], b[:j]) + common(a[i + size:], b[j + size:])


def score(a, b):
    return 2 * common(a, b) / (len(a) + len(b)) if a or b else 1.0
