"""Find faults in conversations and repair their structure with the cheapest edits.

A sound conversation is empty or has pairs of a user and an assistant turn, with one system turn before them at most. Spark
marks the faults and deals out the conversations, sorted by turn; each is then repaired in one pass over its rows. For each
kind of last turn, the pass keeps the cheapest edits so far. Edits are strings of letters (``K`` keep, ``R`` give the
other role, ``D`` delete, ``I`` insert an empty turn). They are stored as linked nodes, so that strings share their beginnings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.ranking import join_on
from tessera.session import store_step

WHITE_SPACE = " \t\n\v\f\r"
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
# Two inserted turns lead from any last turn to any other. Edits that cost more than this above the cheapest can't win.
SLACK = 2 * INSERT
# After so many nodes, the beginning that all remaining strings share is put aside.
MAX_NODES = 20_000
# The role initial of the last turn, by the initials that may follow it. Only the start and an assistant turn may end it.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}


class EditStrings:
    """Strings of letters as linked nodes, each with a rolling hash and its ancestors 1, 2, 4, ... letters back."""

    def __init__(self, modulus: int = 2**61 - 1):
        self.modulus = modulus
        self.letters, self.sizes, self.hashes, self.ancestors = [""], [0], [0], [[]]

    def add(self, node: int, letter: str) -> int:
        back = [node]
        while len(self.ancestors[back[-1]]) >= len(back):
            back.append(self.ancestors[back[-1]][len(back) - 1])
        self.letters.append(letter)
        self.sizes.append(self.sizes[node] + 1)
        self.hashes.append((self.hashes[node] * 131 + ord(letter)) % self.modulus)
        self.ancestors.append(back)
        return len(self.letters) - 1

    def text(self, node: int, end: int = 0) -> str:
        """The letters from behind node ``end`` up to ``node``."""
        found = []
        while node != end:
            found.append(self.letters[node])
            node = self.ancestors[node][0]
        return "".join(reversed(found))

    def _prefix(self, node: int, size: int) -> int:
        while self.sizes[node] > size:
            node = self.ancestors[node][(self.sizes[node] - size).bit_length() - 1]
        return node

    def _equal(self, a: int, b: int) -> bool:
        """Equal hashes are checked letter by letter up to where the nodes are shared, which is at once unless they collide."""
        if self.hashes[a] != self.hashes[b]:
            return False
        while a != b and self.letters[a] == self.letters[b]:
            a, b = self.ancestors[a][0], self.ancestors[b][0]
        return a == b

    def before(self, a: int, b: int) -> bool:
        """Whether the string of ``a`` sorts before that of ``b``, by a search for their longest common prefix."""
        size = min(self.sizes[a], self.sizes[b])
        x, y = self._prefix(a, size), self._prefix(b, size)
        if self._equal(x, y):
            return self.sizes[a] < self.sizes[b]
        for k in range(size.bit_length() - 1, -1, -1):
            if k < len(self.ancestors[x]) and self.hashes[self.ancestors[x][k]] != self.hashes[self.ancestors[y][k]]:
                x, y = self.ancestors[x][k], self.ancestors[y][k]
        if self.letters[x] == self.letters[y] or not self._equal(self.ancestors[x][0], self.ancestors[y][0]):
            return self.text(a) < self.text(b)
        return self.letters[x] < self.letters[y]


class Repair:
    """The cheapest edits of one conversation, row by row: for each last turn their cost, string and repaired text."""

    def __init__(self, modulus: int = 2**61 - 1):
        self.strings, self.modulus, self.settled = EditStrings(modulus), modulus, []
        self.paths = {"": (0, 0, hashlib.sha256())}

    def _offer(self, found: dict, last: str, source: str, cost: int, letter: str, turn: tuple[str, str] | None) -> None:
        """Take these edits for ``last`` if they are cheaper, or as cheap and first in order."""
        cost += self.paths[source][0]
        if last in found and found[last][0] < cost:
            return
        node = self.strings.add(self.paths[source][1], letter)
        if last not in found or cost < found[last][0] or self.strings.before(node, found[last][1]):
            found[last] = (cost, node, source, turn)

    def _take(self, found: dict) -> None:
        """Make the chosen edits the current ones, and bring their repaired texts up to date."""
        least, paths = min(f[0] for f in found.values()), {}
        for last, (cost, node, source, turn) in found.items():
            if cost <= least + SLACK:
                digest = self.paths[source][2]
                if turn is not None:
                    digest = digest.copy()
                    first = source == ""
                    digest.update(("" if first else "\n").encode() + f"{turn[0]}:{turn[1]}".encode())
                paths[last] = (cost, node, digest)
        self.paths = paths

    def _insert(self) -> None:
        for last, source in (("u", ""), ("u", "s"), ("u", "a"), ("a", "u")):
            if source in self.paths:
                found = {k: (cost, node, k, None) for k, (cost, node, _) in self.paths.items()}
                self._offer(found, last, source, INSERT, "I", (ROLES[last], ""))
                self._take(found)

    def add(self, role: str, text: str, fault: str | None) -> None:
        self._insert()
        found: dict = {}
        kept = TRUNCATED if fault == "truncated" else 0
        for source in self.paths:
            self._offer(found, source, source, DELETE, "D", None)
            if fault in (None, "truncated"):
                if role[:1] and role[:1] in FOLLOWS[source]:
                    self._offer(found, role[:1], source, kept, "K", (role, text))
                last = "a" if source == "u" else "u"
                self._offer(found, last, source, kept + REROLE, "R", (ROLES[last], text))
        self._take(found)
        if len(self.strings.letters) > MAX_NODES:
            self._settle()

    def _settle(self) -> None:
        """Put the shared beginning of all strings aside and keep only what differs."""
        texts = {last: self.strings.text(node) for last, (_, node, _) in self.paths.items()}
        first, final = min(texts.values()), max(texts.values())
        shared = next((k for k, (x, y) in enumerate(zip(first, final)) if x != y), min(len(first), len(final)))
        self.settled.append(first[:shared])
        self.strings = EditStrings(self.modulus)
        for last, text in texts.items():
            node = 0
            for letter in text[shared:]:
                node = self.strings.add(node, letter)
            self.paths[last] = (self.paths[last][0], node, self.paths[last][2])

    def result(self) -> tuple[int, str, str]:
        """Cost, edits and the SHA-256 of the repaired rows."""
        self._insert()
        best = self.paths.get("", self.paths.get("a"))
        other = self.paths.get("a", best)
        if other[0] < best[0] or other[0] == best[0] and self.strings.before(other[1], best[1]):
            best = other
        return best[0], "".join(self.settled) + self.strings.text(best[1]), best[2].hexdigest()


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation, from rows sorted by conversation and turn. Only the current conversation is held, without its texts."""
    current, repair = None, None
    for batch in batches:
        done = []
        for conv_id, role, text, fault in zip(*(column.to_pylist() for column in batch.columns)):
            if repair is None or conv_id != current:
                if repair is not None:
                    done.append((current, *repair.result()))
                current, repair = conv_id, Repair()
            repair.add(role, text, fault)
        yield _batch(done, batch.schema.field(0))
    if repair is not None:
        yield _batch([(current, *repair.result())], batch.schema.field(0))


def _batch(rows: list[tuple], key: pa.Field) -> pa.RecordBatch:
    schema = pa.schema([key, ("cost", pa.int64()), ("audit", pa.string()), ("repaired_sha256", pa.string())])
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], f.type) for k, f in enumerate(schema)], schema=schema)


def mark_faults(turns: DataFrame) -> DataFrame:
    """Every row of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) with its first ``fault``: ``blank``, ``duplicate`` (an earlier
    row has the same role and text) or ``truncated`` (no closing mark), else null.

    Also sets ``new_turn`` on the first row of each turn number and ``illegal`` on rows whose role can't follow the one before. Rows go by
    turn, those without one first, then by role and text. Null roles and texts count as one space.
    """
    spoken = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    # All windows and the repair need whole conversations, so that the rows are dealt out once.
    dealt = spoken.withColumn("digest", F.sha2("text", 256)).repartition("conv_id")
    said = Window.partitionBy("conv_id", "role", "digest").orderBy(F.col("turn").asc_nulls_first())
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text", "seen")
    trimmed = F.rtrim("text", F.lit(WHITE_SPACE))
    pair = F.concat(F.left(F.lag("role").over(order), F.lit(1)), F.left("role", F.lit(1)))
    return dealt.withColumn("seen", F.row_number().over(said) > 1).select(
        "conv_id", "turn", "role", "text", "seen",
        F.when(trimmed == "", "blank").when(F.col("seen"), "duplicate")
        .when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), "truncated").alias("fault"),
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(order))).alias("new_turn"),
        F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)).alias("illegal"),
    )


def repair_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Count the faults of every conversation of ``conversations`` (``conv_id``) and repair it.

    ``turns`` as for ``mark_faults``. Blank and repeated rows are deleted, truncated ones are kept at a price. Equally cheap edits go
    by the alphabet. Returns ``gaps`` (missing turn numbers), the counts ``blank``, ``duplicate``, ``truncated`` and ``illegal``, ``cost``,
    ``audit`` (the letters of the edits in order) and ``repaired_sha256`` (over ``role:text`` lines). A conversation without rows has
    no faults and needs no edits. One conversation is repaired by one task, since its digest runs over all its
    texts in order; the task keeps a few letters for each row and no texts.
    """
    marked = store_step(mark_faults(turns), "conversation_repair")
    count = {f: F.count_if(F.col("fault") == f) for f in ("blank", "duplicate", "truncated")}
    faults = marked.groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn")).alias("gaps"),
        *[n.alias(f) for f, n in count.items()], F.count_if("illegal").alias("illegal"),
    )
    ordered = marked.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text", "seen")
    key = marked.schema["conv_id"].dataType.simpleString()
    repaired = ordered.select("conv_id", "role", "text", "fault").mapInArrow(
        _repairs, f"conv_id {key}, cost long, audit string, repaired_sha256 string"
    )
    found = join_on(join_on(conversations.select("conv_id").distinct(), faults, ["conv_id"], "left"), repaired, ["conv_id"], "left")
    empty = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    numbers = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return found.select(
        "conv_id", *[F.coalesce(F.col(c).cast("long"), F.lit(0)).alias(c) for c in numbers],
        *[F.coalesce(c, F.lit(v)).alias(c) for c, v in empty.items()],
    )
