"""Finding secrets (passwords, keys, tokens) in texts with one combined automaton.

All rules are compiled into a single minimal automaton over bytes, held as a transition
array. One pass over the bytes tells which short stretches of text may hold a secret of any
kind; only those stretches are then read with each rule's own pattern for exact bounds.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slidewatch.llm.blocks import text_blocks


@dataclass(frozen=True)
class Rule:
    """A secret is ``head`` followed by as many ``tail`` bytes as there are; shorter than
    ``least`` tail bytes it doesn't count. Patterns match ASCII text."""

    kind: str
    head: str
    tail: str
    least: int

    @property
    def pattern(self) -> str:
        return f"{self.head}({self.tail}+)"

    @property
    def sign(self) -> str:
        """What tells that a secret may be there: the head and one tail byte, or, without a head, a
        tail of full length. Counting tails after heads too would multiply the automaton's states."""
        return f"{self.head}{self.tail}{{{1 if self.head else self.least}}}"


#: Assignments, cloud access keys and long hex strings; reports count these.
BASE_RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", "[A-Za-z0-9+/_.=-]", 6),
    Rule("access", "AKIA", "[A-Z0-9]", 16),
    Rule("hex", "", "[0-9a-f]", 24),
)
#: Published formats of single services, and private keys.
SERVICE_RULES = (
    Rule("forge", "gh[opsur]_", "[A-Za-z0-9]", 36),
    Rule("chat", "xox[abprs]-", "[A-Za-z0-9-]", 10),
    Rule("webtoken", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.", "[A-Za-z0-9_-]", 10),
    Rule("privatekey", "-----BEGIN( [A-Z]+)* PRIVATE KEY----", "-", 1),
)
RULES = BASE_RULES + SERVICE_RULES

SPANS = "array<struct<kind:string,start:int,end:int>>"
LANE_BYTES = 1024
SCAN_BYTES = 1 << 22


class _Nondeterministic:
    """States of the rules' patterns: each has free moves and at most one move on a set of bytes.

    Patterns may use literals, ``\\xHH`` and escaped characters, ``[...]`` classes without
    negation, groups (also ``(?:...)`` and ``(?i:...)``), ``|``, ``?``, ``*``, ``+`` and ``{n}``.
    """

    def __init__(self):
        self.free: list[list[int]] = []
        self.on: list[tuple[frozenset[int], int] | None] = []

    def state(self) -> int:
        self.free.append([])
        self.on.append(None)
        return len(self.free) - 1

    def add(self, pattern: str) -> tuple[int, int]:
        start = self.state()
        end, rest = self._choice(pattern, 0, start, False)
        if rest != len(pattern):
            raise ValueError(f"unbalanced parenthesis in {pattern!r}")
        return start, end

    def _choice(self, text: str, at: int, start: int, any_case: bool) -> tuple[int, int]:
        end = self.state()
        while True:
            last = start
            while at < len(text) and text[at] not in "|)":
                last, at = self._repeated(text, at, last, any_case)
            self.free[last].append(end)
            if at == len(text) or text[at] == ")":
                return end, at
            at += 1

    def _repeated(self, text: str, at: int, start: int, any_case: bool) -> tuple[int, int]:
        """One item and its quantifier; the item is laid out anew for each time it must occur."""
        entry = self.state()
        self.free[start].append(entry)
        end, after = self._item(text, at, entry, any_case)
        sign = text[after] if after < len(text) else ""
        if sign in ("?", "*", "+"):
            leave = self.state()
            self.free[end].append(leave)
            if sign != "+":
                self.free[entry].append(leave)
            if sign != "?":
                self.free[end].append(entry)
            return leave, after + 1
        if sign == "{":
            close = text.index("}", after)
            for _ in range(int(text[after + 1:close]) - 1):
                end, _ = self._item(text, at, end, any_case)
            return end, close + 1
        return end, after

    def _item(self, text: str, at: int, start: int, any_case: bool) -> tuple[int, int]:
        if text[at] == "(":
            any_case = any_case or text.startswith("(?i:", at)
            skip = 4 if text.startswith("(?i:", at) else 3 if text.startswith("(?:", at) else 1
            end, at = self._choice(text, at + skip, start, any_case)
            return end, at + 1
        if text[at] == "[":
            at, allowed = at + 1, set()
            while text[at] != "]":
                low, at = self._byte(text, at)
                high = low
                if text[at] == "-" and text[at + 1] != "]":
                    high, at = self._byte(text, at + 1)
                allowed |= set(range(low, high + 1))
            at += 1
        else:
            low, at = self._byte(text, at)
            allowed = {low}
        if any_case:
            allowed |= {ord(case) for b in allowed for case in (chr(b).lower(), chr(b).upper())}
        end = self.state()
        self.on[start] = (frozenset(allowed), end)
        return end, at

    @staticmethod
    def _byte(text: str, at: int) -> tuple[int, int]:
        if text.startswith("\\x", at):
            return int(text[at + 2:at + 4], 16), at + 4
        at += text[at] == "\\"
        return ord(text[at]), at + 1

    def closure(self, states: set[int]) -> frozenset[int]:
        found, todo = set(states), list(states)
        while todo:
            for state in self.free[todo.pop()]:
                if state not in found:
                    found.add(state)
                    todo.append(state)
        return frozenset(state for state in found if self.on[state] or not self.free[state])


class Automaton:
    """The rules' combined automaton: ``moves[state, byte class]`` is the next state.

    State 0 has read nothing of use; the last state means that a rule's sign was found and is
    never left. ``resets`` marks bytes that lead back to state 0 from every other state:
    texts can be cut after them and the parts be read side by side.
    """

    def __init__(self, rules: tuple[Rule, ...] = RULES):
        nfa, starts, accepts = _Nondeterministic(), set(), set()
        for rule in rules:
            start, end = nfa.add(rule.sign)
            starts.add(start)
            accepts.add(end)
        byte_sets = sorted({move[0] for move in nfa.on if move}, key=sorted)
        same = {}
        self.classes = np.array([same.setdefault(tuple(b in s for s in byte_sets), len(same)) for b in range(256)], np.uint8)
        members = [int(np.flatnonzero(self.classes == c)[0]) for c in range(len(same))]
        begin = nfa.closure(starts)
        number, todo, rows = {begin: 0}, [begin], []
        for states in todo:
            row = []
            for byte in members:
                reached = {move[1] for state in states if (move := nfa.on[state]) and byte in move[0]}
                target = nfa.closure(reached) | begin
                if target & accepts:
                    row.append(-1)
                    continue
                if target not in number:
                    number[target] = len(number)
                    todo.append(target)
                row.append(number[target])
            rows.append(row)
        moves = np.array(rows)
        found = len(moves)
        moves = np.vstack([np.where(moves < 0, found, moves), np.full((1, len(members)), found)])
        self.moves = self._minimal(moves)
        self.found = len(self.moves) - 1
        self.resets = (self.moves[:-1] == 0).all(axis=0)[self.classes]

    @staticmethod
    def _minimal(moves: np.ndarray) -> np.ndarray:
        """States that no continuation can tell apart become one; the accepting one stays last."""
        block = np.zeros(len(moves), np.int64)
        block[-1] = 1
        while True:
            _, first, finer = np.unique(np.column_stack([block, block[moves]]), axis=0, return_index=True, return_inverse=True)
            finer = finer.reshape(-1)
            if len(first) == block.max() + 1:
                break
            block = finer
        order = np.argsort(first)
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        return rank[finer][moves[first[order]]]

    def stretches(self, data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int]]:
        """Start and end of the parts of ``data`` that hold a rule's sign; no secret crosses a part's bounds."""
        if not len(data):
            return []
        cuts = np.flatnonzero(self.resets[data]) + 1
        wanted = np.searchsorted(cuts, np.arange(LANE_BYTES, len(data), LANE_BYTES))
        bounds = np.unique(np.concatenate([offsets, cuts[wanted[wanted < len(cuts)]], [0, len(data)]]))
        order = np.argsort(-np.diff(bounds), kind="stable")
        at, length = bounds[order], np.diff(bounds)[order]
        classes, width = self.classes[data], self.moves.shape[1]
        table = (self.moves * width).astype(np.int32).ravel()
        state = np.zeros(len(order), np.int32)
        running = len(order) - np.searchsorted(length[::-1], np.arange(length[0]), "right")
        for step, n in enumerate(running):
            state[:n] = table[state[:n] + classes[at[:n] + step]]
        hit = np.sort(order[state == self.found * width])
        return [(int(bounds[i]), int(bounds[i + 1])) for i in hit]


@lru_cache(maxsize=4)
def _compiled(rules: tuple[Rule, ...]) -> tuple[Automaton, list]:
    return Automaton(rules), [(rule, re.compile(rule.pattern.encode())) for rule in rules]


def spans_in(texts: pa.Array, rules: tuple[Rule, ...] = RULES) -> list[list[tuple[str, int, int]]]:
    """For each text its secrets as (kind, start, end) in characters, by start, then rule order."""
    automaton, patterns = _compiled(rules)
    found: list[list] = [[] for _ in range(len(texts))]
    for row, data, offsets in text_blocks(texts, SCAN_BYTES):
        before: dict[int, np.ndarray] = {}
        for start, end in automaton.stretches(data, offsets):
            text = int(np.searchsorted(offsets, start, "right")) - 1
            if text not in before:
                content = data[offsets[text]:offsets[text + 1]]
                before[text] = np.concatenate([[0], np.cumsum((content & 0xC0) != 0x80)])
            content, shift = data[start:end].tobytes(), start - offsets[text]
            for order, (rule, pattern) in enumerate(patterns):
                for match in pattern.finditer(content):
                    if match.end() - match.start(match.lastindex) >= rule.least:
                        bounds = before[text][[match.start() + shift, match.end() + shift]]
                        found[row + text].append((int(bounds[0]), order, int(bounds[1])))
    return [[(rules[order].kind, start, end) for start, order, end in sorted(spans)] for spans in found]


def secret_spans(text: Column | str, rules: tuple[Rule, ...] = RULES) -> Column:
    """The secrets in a text: an array of kind, start and end (characters, end exclusive).

    For each kind the matches are the leftmost ones that don't overlap, less those that are
    too short. A null or empty text has none.
    """

    @F.arrow_udf(SPANS)
    def find(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        rows = [[{"kind": k, "start": s, "end": e} for k, s, e in spans] for spans in spans_in(texts, rules)]
        return pa.array(rows, kind)

    return find(text)


def redacted(text: Column | str, rules: tuple[Rule, ...] = RULES) -> Column:
    """The text with each secret replaced by ``[kind]``; overlapping secrets become one, named for
    the first. Texts without secrets, and nulls, stay as they are."""

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        kept = texts.to_pylist()
        for row, spans in enumerate(spans_in(texts, rules)):
            parts, at = [], 0
            for kind, start, end in spans:
                if start >= at:
                    parts += [kept[row][at:start], f"[{kind}]"]
                at = max(at, end)
            if spans:
                kept[row] = "".join([*parts, kept[row][at:]])
        return pa.array(kept, pa.string())

    return redact(text)


def without_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with the secrets in ``text`` redacted, and ``n_chars`` counted anew if it is there."""
    cleaned = docs.withColumn("text", redacted("text"))
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cleaned


def secret_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document how many secrets of each base kind its whole text holds, and where all
    secrets lie, as ``kind:start:end`` joined by commas; ``base_sha256`` is a digest of the
    base kinds' part of that list, to compare runs without keeping positions."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    base = [rule.kind for rule in BASE_RULES]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = docs.select("doc_id", secret_spans("text").alias("secrets"))
    return found.select(
        "doc_id", *[count(kind) for kind in base],
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))
