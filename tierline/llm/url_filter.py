"""Allow or block URLs with glob rules, all evaluated at once by a bit-parallel automaton.

Each position of each pattern is one bit in a state vector of as many 64-bit words as needed.
For each byte of a URL, a shift and two table lookups advance all patterns (Shift-And). Matching
time is linear in the URL length for any set of patterns.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.functions.text import ascii_lower
from tierline.llm.columns import with_derived_columns
from tierline.llm.texts import TextBuffer

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_GLOB_TOKEN = re.compile(r"\\.|\*\*|.", re.DOTALL)

_ANY_BYTE = np.ones(256, bool)
_NO_SLASH = np.arange(256) != ord("/")
_CONTINUATION = np.arange(256) & 0xC0 == 0x80

_MAX_STATE_WORDS = 1 << 18
_STEPS_BETWEEN_SWEEPS = 16


@dataclass(frozen=True)
class UrlRule:
    """A glob rule matched against the entire canonical URL: a dot, the host and the path.

    ``**`` matches any text, ``*`` matches any text without a slash, and ``?`` matches one character
    other than a slash. A backslash escapes the next character.
    """

    verdict: str
    pattern: str
    name: str | None = None

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}")

    @classmethod
    def site(cls, verdict: str, host: str, path: str = "/") -> UrlRule:
        """Create a rule matching the prefix ``path`` on a host and all its subdomains."""
        if not path.startswith("/"):
            raise ValueError(f"A path starts with a slash, unlike {path!r}")
        name = host.encode().lower().decode() + path
        escaped = re.sub(r"[*?\\]", r"\\\g<0>", name)
        return cls(verdict, f"*.{escaped}**", name)


def apply_url_rules(
    pages: DataFrame, rules: Sequence[UrlRule], default: str = ALLOW
) -> DataFrame:
    """Match each ``url`` to the rules, adding or replacing ``host, path, rule, pattern, verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased.
    The path follows it, up to a ``?`` or ``#``. The matching rule with the longest name takes
    precedence; ties and unnamed rules are resolved in list order. If no rule matches, ``rule`` and
    ``pattern`` are null and the verdict is ``default``.

    A null URL, or one without ``://``, has an empty host and path. There is no URL length limit.
    Rows are evaluated independently, so duplicates are preserved. Empty input returns no rows.
    """
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name or ""))
    sorted_rules.append(UrlRule(default, "**"))
    automaton = GlobAutomaton([rule.pattern for rule in sorted_rules])
    rule_columns = {
        "rule": pa.array([rule.name for rule in sorted_rules], pa.string()),
        "pattern": pa.array(
            [*(rule.pattern for rule in sorted_rules[:-1]), None], pa.string()
        ),
        "verdict": pa.array([rule.verdict for rule in sorted_rules]),
    }

    def match_rules(canonical_urls: pa.ChunkedArray) -> dict[str, pa.Array]:
        rule_indices = automaton.first_matches(TextBuffer.of(canonical_urls))
        return {
            name: values.take(rule_indices) for name, values in rule_columns.items()
        }

    def extract_url_part(group: int) -> Column:
        return F.coalesce(F.regexp_extract("url", _HOST_AND_PATH, group), F.lit(""))

    return with_derived_columns(
        pages.withColumns(
            {"host": ascii_lower(extract_url_part(1)), "path": extract_url_part(2)}
        ),
        F.concat(F.lit("."), "host", "path"),
        match_rules,
        "rule string, pattern string, verdict string",
    )


class GlobAutomaton:
    """Matches many globs against entire texts. Transition tables take 64 bytes per pattern byte.

    Each pattern has a start bit and one state bit per byte it must consume. A state is entered from
    the next lower bit, and self-loops on the bytes accepted by a wildcard that follows it.
    """

    def __init__(self, patterns: Sequence[str]) -> None:
        compiled = [_compile_glob(pattern) for pattern in patterns]
        sizes = np.array([len(transitions) for transitions, _ in compiled])
        self._pattern_of_bit = np.repeat(np.arange(len(sizes)), sizes)
        transitions, self_loops = (np.concatenate(tables) for tables in zip(*compiled))
        bits = np.arange(len(transitions))
        ends = np.cumsum(sizes)
        is_final = np.isin(bits, ends - 1)
        self._enters = _pack_bits(transitions.T)
        self._stays = _pack_bits(self_loops.T)
        self._initial = _pack_bits(np.isin(bits, ends - sizes))
        self._final = _pack_bits(is_final)
        self._undecided = ~_pack_bits(is_final & self_loops.all(axis=1))

    def first_matches(self, texts: TextBuffer) -> np.ndarray:
        """Return the index of the first matching pattern for each text, or -1 if none matches."""
        matches = np.full(len(texts), -1)
        batch_size = max(1, _MAX_STATE_WORDS // len(self._initial))
        for start in range(0, len(texts), batch_size):
            accepted = (
                self._run(texts.data, texts.offsets[start : start + batch_size + 1])
                & self._final
            )
            rows = np.flatnonzero(accepted.any(axis=1))
            word_indices = (accepted[rows] != 0).argmax(axis=1)
            match_bits = accepted[rows, word_indices]
            trailing_zeros = np.bitwise_count(~match_bits & (match_bits - np.uint64(1)))
            matches[start + rows] = self._pattern_of_bit[
                64 * word_indices + trailing_zeros
            ]
        return matches

    def _run(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the end state of each text, stopping early once its matches can't change."""
        end_states = np.tile(self._initial, (len(offsets) - 1, 1))
        rows = np.flatnonzero(np.diff(offsets))
        states, bytes_read = end_states[rows], 0
        while len(rows):
            symbols = data[offsets[rows] + bytes_read]
            shifted = states << np.uint64(1)
            shifted[:, 1:] |= states[:, :-1] >> np.uint64(63)
            states = shifted & self._enters[symbols] | states & self._stays[symbols]
            bytes_read += 1
            done = offsets[rows] + bytes_read == offsets[rows + 1]
            if bytes_read % _STEPS_BETWEEN_SWEEPS == 0:
                done |= ~(states & self._undecided).any(axis=1)
            if done.any():
                end_states[rows[done]] = states[done]
                rows, states = rows[~done], states[~done]
        return end_states


def _compile_glob(pattern: str) -> tuple[np.ndarray, np.ndarray]:
    """Compile a glob into byte masks for each state's incoming transition and self-loop."""
    transitions = [~_ANY_BYTE]
    self_loops = [~_ANY_BYTE]
    for token in _GLOB_TOKEN.findall(pattern):
        if token in ("*", "**"):
            self_loops[-1] = self_loops[-1] | (_NO_SLASH if token == "*" else _ANY_BYTE)
        elif token == "?":
            transitions.append(_NO_SLASH & ~_CONTINUATION)
            self_loops.append(_CONTINUATION)
        else:
            for byte in token[-1].encode():
                transitions.append(np.arange(256) == byte)
                self_loops.append(~_ANY_BYTE)
    return np.array(transitions), np.array(self_loops)


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack booleans along the last axis into 64-bit words, least significant bit first."""
    padding = [(0, 0)] * (bits.ndim - 1) + [(0, -bits.shape[-1] % 64)]
    packed = np.packbits(np.pad(bits, padding), axis=-1, bitorder="little")
    return np.ascontiguousarray(packed).view("<u8")
