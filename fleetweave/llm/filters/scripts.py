"""Split texts into words, each in a single Unicode script."""

from __future__ import annotations

import functools
import sys
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from fleetweave.llm.common.arrays import lengths_to_bounds

# Inclusive Unicode block ranges for each script. All other letters map to one fallback script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF), (0xA720, 0xA7FF), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F), (0xA640, 0xA69F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
_NO_LETTER, _MARK, _OTHER_SCRIPT = range(3)
SCRIPT_COUNT = _OTHER_SCRIPT + 1 + len(SCRIPT_RANGES)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, concatenated with a separator before and after each text.

    ``letters`` holds lowercase code points, with 0 for non-word characters. Each word has start and
    end offsets into ``letters`` and a script id. ``bounds`` gives each text's word index range.
    """

    letters: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    scripts: np.ndarray
    text_starts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Split ``texts`` into runs of same-script letters and their trailing combining marks."""
        strings = [
            data.decode(errors="replace")
            for data in texts.cast(pa.binary()).to_pylist()
        ]
        code_points = np.frombuffer(
            f" {' '.join(strings)} ".encode("utf-32-le"), "<u4"
        ).astype(np.intp)
        script_table, lower_table = _build_lookup_tables()
        scripts = script_table[code_points]
        if (is_mark := scripts == _MARK).any():
            scripts = scripts[
                np.maximum.accumulate(np.arange(len(code_points)) * ~is_mark)
            ]
        run_bounds = np.flatnonzero(scripts[1:] != scripts[:-1]) + 1
        word_run_indices = np.flatnonzero(scripts[run_bounds] != _NO_LETTER)
        starts = run_bounds[word_run_indices]
        ends = run_bounds[word_run_indices + 1]
        text_starts = 1 + lengths_to_bounds([len(string) + 1 for string in strings])
        letters = lower_table[code_points] * (scripts != _NO_LETTER)
        bounds = np.searchsorted(starts, text_starts)
        return cls(letters, starts, ends, scripts[starts], text_starts[:-1], bounds)


@functools.cache
def _build_lookup_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build tables that map each code point to its script id and its lowercase code point."""
    characters = map(chr, range(sys.maxunicode + 1))
    categories = np.frombuffer(
        "".join(map(unicodedata.category, characters)).encode(), "S1"
    )[::2]
    script_table = np.full(len(categories), _OTHER_SCRIPT, np.uint8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), _OTHER_SCRIPT + 1):
        for first, last in ranges:
            script_table[first : last + 1] = script_id
    script_table[categories != b"L"] = _NO_LETTER
    script_table[categories == b"M"] = _MARK
    lower_table = np.arange(len(categories), dtype=np.uint32)
    lower_table[categories == b"L"] = [
        ord(chr(code).lower()[0]) for code in lower_table[categories == b"L"].tolist()
    ]
    return script_table, lower_table
