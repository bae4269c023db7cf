"""Hierarchical Pitman-Yor restaurants in numpy: words, spelled by bytes in context.

Words are customers of one restaurant.  A new table there draws its word from a
spelling model, whose restaurants are the contexts of up to three preceding bytes;
each shares the parent with the shorter context, down to equal chances for all bytes.
Preceding bytes are seen as one of 32 kinds, so the whole spelling model is a table
of 32 x 32 x 32 x 256 numbers however large the corpus is.

A customer sits at a new table with a chance that depends on the parent's probability.
``seat`` draws the number of tables for given numbers of customers, letting ever larger
groups in together once a dish has many customers.

``Contexts`` are restaurants for the words after one and two others.
"""

from __future__ import annotations

import numpy as np

KINDS = 32
END = 32  # a space ends each word; no word contains one
STRENGTH = 1.0
#: Bits of a word's number in a code.
BITS = 20


def _kind(byte: int) -> int:
    """0: start of the word; letters by themselves; digits, signs and UTF-8 bytes in groups."""
    if byte == END:
        return 0
    if 97 <= byte <= 122:
        return byte - 96
    if byte < 128:
        return 27 if 48 <= byte <= 57 else 28
    return 29 if byte >= 192 else 30 + byte % 2


KIND = np.array([_kind(b) for b in range(256)])


def spell(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The (context, byte) codes of all words, each with its end, and the words' starts."""
    raw = np.frombuffer(b" ".join(words) + b" ", np.uint8)
    kind = np.concatenate(([0, 0, 0], KIND[raw]))
    last = kind[2:-1]
    second = np.where(last == 0, 0, kind[1:-2])
    third = np.where(second == 0, 0, kind[:-3])
    length = np.fromiter(map(len, words), np.int64, len(words)) + 1
    return ((third * KINDS + second) * KINDS + last) * 256 + raw, np.cumsum(length) - length


def discount(once: int, twice: int) -> float:
    """From the numbers of dishes with one and with two customers."""
    return min(max(once / max(once + 2 * twice, 1), 0.05), 0.95)


def _own_discount(customers: np.ndarray) -> float:
    return discount(int((customers == 1).sum()), int((customers == 2).sum()))


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """Evenly spread 64-bit numbers, always the same for a key and a seed."""
    x = keys.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def seat(customers: np.ndarray, weight: np.ndarray, cut: float, keys: np.ndarray, seed: int) -> np.ndarray:
    """Tables drawn for each dish; ``weight`` is what a new table weighs, the restaurant's
    strength times the parent's probability of the dish.  The draws follow from the
    dishes' ``keys`` and the seed alone, not from the order or company of the dishes."""
    tables = np.minimum(customers, 1)
    seated = tables.copy()
    left = np.flatnonzero(customers > 1)
    step = 0
    while len(left):
        group = np.minimum(customers[left] - seated[left], np.maximum(seated[left] // 4, 1))
        chance = weight[left] / (weight[left] + seated[left] - cut * tables[left])
        luck = (mixed(keys[left], seed << 20 | step) >> np.uint64(11)) * 2.0**-53
        tables[left] += (group * chance + luck).astype(np.int64)
        seated[left] += group
        left = left[seated[left] < customers[left]]
        step += 1
    return tables


class Restaurants:
    """Restaurants of one level, given by sorted codes of a context and a word, whose last
    ``BITS`` bits are the word.  Dishes without customers may be among them.

    ``cut`` is the level's discount, where these are not all of its restaurants.  ``whole``
    has the customers and the tables of each restaurant that has other dishes elsewhere,
    and -1 for the others."""

    def __init__(self, codes: np.ndarray, customers: np.ndarray, cut: float | None = None, whole: tuple[np.ndarray, np.ndarray] | None = None):
        self.codes, self.word = codes, codes & (1 << BITS) - 1
        self.context = np.cumsum(np.diff(codes >> BITS, prepend=-1) != 0) - 1
        self.level_cut, self.whole = cut, whole or (-1, -1)
        self.welcome(customers)
        self.tables = np.minimum(customers, 1)

    def welcome(self, customers: np.ndarray) -> None:
        self.customers, self.cut = customers, self.level_cut or _own_discount(customers)

    def _total(self, values: np.ndarray, whole: np.ndarray | int) -> np.ndarray:
        own = np.bincount(self.context, values)
        return np.where(np.less(whole, 0), own, whole)[self.context]

    def _new_table(self, parent: np.ndarray) -> np.ndarray:
        return (STRENGTH + self.cut * self._total(self.tables, self.whole[1])) * parent

    def sit(self, parent: np.ndarray, seed: int) -> None:
        """Draw the tables again; ``parent`` has the parent's probability of each dish."""
        self.tables = seat(self.customers, self._new_table(parent), self.cut, self.codes, seed)

    def chances(self, parent: np.ndarray) -> np.ndarray:
        own = self.customers - self.cut * self.tables
        return (own + self._new_table(parent)) / (STRENGTH + self._total(self.customers, self.whole[0]))


class Contexts:
    """Restaurants for two preceding words, whose parents are those for the last of them.

    Codes hold the word before, the one before that, and the word itself; ``root`` has the
    probability of every word in the parent of all, ``cuts`` the discounts after two words
    and after one."""

    def __init__(self, codes: np.ndarray, customers: np.ndarray, root: np.ndarray, cuts: tuple[float | None, float | None] = (None, None)):
        self.two = Restaurants(codes, customers, cuts[0])
        pairs, self.pair = np.unique(codes >> 2 * BITS << BITS | self.two.word, return_inverse=True)
        self.one = Restaurants(pairs, self._sent(), cuts[1])
        self.root = root[self.one.word]

    def _sent(self) -> np.ndarray:
        return np.bincount(self.pair, self.two.tables).astype(np.int64)

    def sweep(self, seed: int) -> None:
        self.two.sit(self.one.chances(self.root)[self.pair], 2 * seed)
        self.one.welcome(self._sent())
        self.one.sit(self.root, 2 * seed + 1)

    def chances(self) -> np.ndarray:
        return self.two.chances(self.one.chances(self.root)[self.pair])

    def tables(self, words: int) -> np.ndarray:
        """The tables of every word, over all restaurants for one preceding word."""
        return np.bincount(self.one.word, self.one.tables, words).astype(np.int64)


class Spelling:
    """The context restaurants, after ``sweeps`` Gibbs sweeps over their seating.

    A level holds, for contexts of one length, the codes in use, their customers and
    their tables.  ``log10`` has the log-probability of every code.
    """

    def __init__(self, codes: np.ndarray, customers: np.ndarray, seed: int, sweeps: int = 4):
        self.levels = {3: (codes, customers, np.minimum(customers, 1))}
        for depth in (2, 1, 0):
            self.levels[depth] = self._parent(depth)
        for number in range(sweeps):
            for depth in (3, 2, 1, 0):
                if depth < 3:
                    self.levels[depth] = self._parent(depth)
                codes, customers, _ = self.levels[depth]
                new = self._new_table(depth, codes) * self.chances(depth - 1, codes)
                self.levels[depth] = codes, customers, seat(customers, new, _own_discount(customers), codes, seed * sweeps + number)
        size = KINDS**2 * 256
        self.log10 = np.concatenate([np.log10(self.chances(3, np.arange(size) + size * kind)).astype(np.float32)
                                     for kind in range(KINDS)])

    def _parent(self, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The level of contexts of length ``depth``, whose customers are the tables of the
        next longer ones."""
        codes, _, tables = self.levels[depth + 1]
        codes, place = np.unique(codes % (KINDS**depth * 256), return_inverse=True)
        customers = np.bincount(place, tables, len(codes)).astype(np.int64)
        return codes, customers, np.minimum(customers, 1)

    def _totals(self, depth: int, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.levels[depth][0] // 256, values, KINDS**depth)

    def _new_table(self, depth: int, codes: np.ndarray) -> np.ndarray:
        """What a new table weighs in each code's restaurant."""
        _, customers, tables = self.levels[depth]
        return (STRENGTH + _own_discount(customers) * self._totals(depth, tables))[codes // 256]

    def chances(self, depth: int, codes: np.ndarray) -> np.ndarray:
        """The probability of each code's byte after the last ``depth`` bytes of its context."""
        if depth < 0:
            return np.full(len(codes), 1 / 256)
        codes = codes % (KINDS**depth * 256)
        known, customers, tables = self.levels[depth]
        own = np.append(customers - _own_discount(customers) * tables, 0.0)
        at = np.searchsorted(known, codes)
        at[np.append(known, -1)[at] != codes] = len(known)  # an unknown code has no customers
        new = self._new_table(depth, codes) * self.chances(depth - 1, codes)
        return (own[at] + new) / (STRENGTH + self._totals(depth, customers)[codes // 256])
