"""Where a text puts something under a licence by naming it.

A name alone is no statement: it follows words such as "licensed under" or
"License:", stands before "licensed", or heads a line as the licence's title.
Statements may be wrapped over lines, as in comment blocks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np

from trackscope.llm.words import hash_word

_CC = r"(?:cc|creative ?commons)(?: org licenses)?(?: licen[cs]e)?"
_BY, _NC, _SA, _ND = "(?:by|attribution)", "(?:nc|non ?commercial)", "(?:sa|share ?alike)", r"(?:nd|no ?deriv\w*)"

#: Each family's names, as patterns on words with one blank between them.
NAMES = {
    "MIT": "mit|expat",
    "Apache": "apache",
    "BSD": "bsd",
    "AGPL": r"agpl(?:v?\d)?|affero (?:gpl|general public)",
    "LGPL": r"lgpl(?:v?\d)?|(?:lesser|library) (?:gpl|general public)",
    "GPL": r"gpl(?:v?\d)?|general public",
    "MPL": r"mpl(?:v?\d)?|mozilla public",
    "CC BY-NC-SA": f"{_CC} {_BY} {_NC} {_SA}",
    "CC BY-NC-ND": f"{_CC} {_BY} {_NC} {_ND}",
    "CC BY-NC": f"{_CC} {_BY} {_NC}",
    "CC BY-SA": f"{_CC} {_BY} {_SA}",
    "CC BY-ND": f"{_CC} {_BY} {_ND}",
    "CC BY": f"{_CC} {_BY}",
    "Public domain": "cc0|cc zero|creative ?commons zero|unlicense|public domain",
}

_FIRST = (
    "mit expat apache bsd affero lesser library general mozilla cc creative creativecommons cc0 unlicense public"
    " agpl agplv3 agpl3 lgpl lgplv2 lgplv3 lgpl2 lgpl3 gpl gplv1 gplv2 gplv3 gpl2 gpl3 mpl mplv1 mplv2 mpl1 mpl2"
)
#: Hashes of the words that names begin with.
FIRST_WORDS = np.unique(np.array([hash_word(x) for x in _FIRST.split()], dtype=np.uint64))

_KIND = r"the|an?|gnu|new|modified|simplified|revised|original|permissive|v?\d+|clause"
#: Words that may stand between "licensed" and the name, besides other names.
_BETWEEN = (
    rf"{_KIND}|this|is|are|terms|and|conditions|of|either|both|any|or|under|to|by|in|into|with|at|your|choice|option|dual"
    r"|versions?|only|later|open|source|software|style|like|international|unported|https?|www|opensource|org|spdx"
    r"|identifier|name|type|licen[cs]e[sd]?"
)
_GRANT = (
    r"licen[cs](?:e|es|ed|ing)|(?:released|(?:re)?distributed|published|provided|offered|shared|covered|governed|issued"
    r"|dedicated|placed|available|terms|subject)(?: \w+)? (?:under|by|to|of|in|into)|copy of"
)
_ANY_NAME = "|".join(NAMES.values())
_NAME = re.compile("(?:" + "|".join(f"({x})" for x in NAMES.values()) + r")\b", re.I)
_GRANTED = re.compile(rf"\b(?:{_GRANT})(?: (?:{_BETWEEN}|{_ANY_NAME}))* $", re.I)
_UNDER = re.compile(rf"\bunder(?: (?:{_KIND}))* $", re.I)
_TITLE = re.compile(rf"^ ?(?:(?:{_KIND}) )*$", re.I)
_LICENSED = re.compile(r"(?: (?:style|like|v?\d+|clause))* licen[cs]ed\b", re.I)
_LICENCE = re.compile(r"(?: (?:style|like|v?\d+|clause|software))* licen[cs]e\b", re.I)
_TOLD = re.compile(r" (?:is|was|has|does|did|were|are|can|could|will|would|requires?|allows?|permits?)\b", re.I)
_CLEAR = re.compile(r"a?l?gpl|mpl|cc|creative|unlicense", re.I)
_ALONE = re.compile(r"(?: (?:v?\d+|only|or|later|international|unported|universal))*", re.I)
_LINE_END = re.compile(rb"\w+[^\w\n]*(?:\n|$)")
_GAP = re.compile(rb"[^A-Za-z0-9]+")

#: Bytes before and after the start of a name that are read to tell whether it is a statement.
_BEFORE, _AFTER = 200, 120


def _plain(text: bytes) -> str:
    return _GAP.sub(b" ", text).decode()


def _states(before: bytes, after: bytes, name: re.Match) -> bool:
    """Whether a name between these texts puts something under the licence."""
    rest = name.string[name.end() :]
    if name[0] == "mit" and not _LICENCE.match(rest) and not _LICENSED.match(rest) and not _LINE_END.match(after):
        return False  # the German word
    lead = _plain(before)
    if _GRANTED.search(lead) or _LICENSED.match(rest) or " org licenses " in name[0].lower():
        return True
    heads = _TITLE.match(_plain(before[before.rfind(b"\n") + 1 :]))
    licence = _LICENCE.match(rest)
    if not licence:  # short names that mean nothing else may be the whole line
        line = _plain(after.split(b"\n")[0]).strip()
        return bool(heads and _CLEAR.match(name[0]) and _ALONE.fullmatch(line, name.end()))
    return bool(_UNDER.search(lead) or (heads and not _TOLD.match(rest, licence.end())))


def named_licences(
    data: np.ndarray, bounds: np.ndarray, words: np.ndarray, first_word: np.ndarray, starts: np.ndarray
) -> Iterator[tuple[int, str]]:
    """Number of the word and family of each licence that the texts name for something.

    ``data`` and ``bounds`` hold the texts, the others are their words as
    :func:`trackscope.llm.words.hash_words` gives them, without punctuation.
    """
    likely = np.zeros(1 << 16, dtype=bool)
    likely[FIRST_WORDS & np.uint64(0xFFFF)] = True
    at = np.flatnonzero(likely[words & np.uint64(0xFFFF)])
    at = at[np.isin(words[at], FIRST_WORDS)]
    rows = np.searchsorted(first_word, at, "right") - 1
    past = 0
    for word, start, low, high in zip(at.tolist(), starts[at].tolist(), bounds[rows].tolist(), bounds[rows + 1].tolist()):
        if word < past:
            continue  # within the name before
        after = data[start : min(high, start + _AFTER)].tobytes()
        name = _NAME.match(_plain(after))
        if name:
            past = word + name[0].count(" ") + 1
            if _states(data[max(low, start - _BEFORE) : start].tobytes(), after, name):
                yield word, list(NAMES)[name.lastindex - 1]
