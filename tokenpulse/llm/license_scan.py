"""Licence scans: which licences and notices a document holds, how completely, and where.

Templates are short notices and whole licence texts, taken passage by passage. Each passage is
cut into runs of three words, and winnowing keeps the run with the smallest hash of every two
neighbours. The inverted index from these fingerprints to passages is small. A document's runs
are looked up in it, and matches on about the same diagonal make a candidate. Aligning the
passage with the words around that diagonal, within a narrow band, then tells how many of its
words are there in order, and where they begin and end. The words that tell a notice from those
of sibling licences, such as the full name and version, must be there unbroken. Passages of one
template that follow each other in order are one finding, so a changed or partial licence is
found with the share of the whole text that is there.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tokenpulse.llm.words import Words, byte_set, chunks, read_words

#: How a notice begins, before the licence's name.
_LEADS = ("Licensed under", "Released under", "This work is licensed under", "Distributed under the terms of")

#: Names of licences as notices have them.
_NAMES = {
    "MIT": ("the {MIT License}",),
    "MIT-0": ("the {MIT No Attribution License}", "the {MIT-0 License}"),
    "ISC": ("the {ISC License}",),
    "Zlib": ("the {zlib License}",),
    "BSL-1.0": ("the {Boost Software License, Version 1.0}", "the {Boost Software License 1.0}"),
    "Unlicense": ("the {Unlicense}",),
    "BSD-2-Clause": ("the {BSD 2-Clause} License", "the {2-Clause BSD} License", "the {Simplified BSD} License"),
    "BSD-3-Clause": ("the {BSD 3-Clause} License", "the {3-Clause BSD} License", "the {New BSD} License", "the {Modified BSD} License"),
    "BSD-4-Clause": ("the {BSD 4-Clause} License", "the {4-Clause BSD} License", "the {Original BSD} License"),
    "OFL-1.1": ("the {SIL Open Font License, Version 1.1}", "the {SIL Open Font License 1.1}"),
    "CC0-1.0": ("{CC0 1.0} Universal", "{CC0 1.0}", "the {Creative Commons Zero v1.0} Universal License", "a {Creative Commons CC0 1.0} Universal License"),
}


def _versioned_names() -> Iterator[tuple[str, str]]:
    """Licences that differ from their siblings by version or by a word, and their names."""
    families = [
        ("Apache", "Apache License", ("1.0", "1.1", "2.0")),
        ("MPL", "Mozilla Public License", ("1.0", "1.1", "2.0")),
        ("EPL", "Eclipse Public License", ("1.0", "2.0")),
        ("Artistic", "Artistic License", ("1.0", "2.0")),
        ("GFDL", "GNU Free Documentation License", ("1.1", "1.2", "1.3")),
        ("GPL", "GNU General Public License", ("1", "2", "3")),
        ("LGPL", "GNU Library General Public License", ("2",)),
        ("LGPL", "GNU Lesser General Public License", ("2.1", "3")),
        ("AGPL", "GNU Affero General Public License", ("3",)),
    ]
    for family, name, versions in families:
        for v in versions:
            license = f"{family}-{v if '.' in v else v + '.0'}"
            for phrase in (f"{name}, version {v}", f"{name} {v}", f"{name} v{v}", f"{name}, v. {v}", f"version {v} of the {name}"):
                yield license, f"{'' if phrase[0] == 'v' else 'the '}{{{phrase}}}"
            if family.endswith("GPL"):
                for phrase in (f"GNU {family} v{v}", f"GNU {family} version {v}", f"the {family}v{v}", f"the {family} v{v}", f"the {family} version {v}"):
                    yield license, f"{{{phrase}}}"
    parts = {"BY": "Attribution", "NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}
    apart = parts | {"NC": "Non-Commercial", "SA": "Share-Alike", "ND": "No-Derivatives"}
    scopes = {"1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}
    for code in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"):
        for v, scope in scopes.items():
            license = f"CC-{code}-{v}"
            yield license, f"{{CC {code} {v}}}"
            for spelling in (parts, apart, parts | {"ND": "NoDerivs"}):
                name = "-".join(spelling[p] for p in code.split("-"))
                yield license, f"a {{Creative Commons {name} {v}}} {scope} License"
                yield license, f"the {{Creative Commons {name} {v}}} License"


def _gnu_header(name: str, version: str) -> str:
    return (
        f"This program is free software: you can redistribute it and/or modify it under the terms of the {{{name} as published by "
        f"the Free Software Foundation, either version {version}}} of the License, or (at your option) any later version.\n\n"
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
        f"warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details.\n\n"
        f"You should have received a copy of the {name} along with this program. If not, see <https://www.gnu.org/licenses/>."
    )


#: Notices for the head of a file.
_HEADERS = {
    "Apache-2.0": (
        'Licensed under the {Apache License, Version 2.0} (the "License"); you may not use this file except in compliance with '
        "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0\n\n"
        'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS '
        'IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific '
        "language governing permissions and limitations under the License."
    ),
    "GPL-1.0": _gnu_header("GNU General Public License", "1"),
    "GPL-2.0": _gnu_header("GNU General Public License", "2"),
    "GPL-3.0": _gnu_header("GNU General Public License", "3"),
    "LGPL-2.0": _gnu_header("GNU Library General Public License", "2"),
    "LGPL-2.1": _gnu_header("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": _gnu_header("GNU Lesser General Public License", "3"),
    "AGPL-3.0": _gnu_header("GNU Affero General Public License", "3"),
    "MPL-1.1": "The contents of this file are subject to the {Mozilla Public License Version 1.1}",
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}.\n\n"
        "If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."
    ),
}


def _notices() -> dict[str, tuple[str, ...]]:
    found: dict[str, list[str]] = {"MIT": ["Released under the {MIT License}."]}
    for file in sorted(files("tokenpulse.llm").joinpath("licenses").iterdir(), key=lambda f: f.name):
        found.setdefault(file.name.removesuffix(".txt"), []).append(file.read_text(encoding="utf-8"))
    for license, header in _HEADERS.items():
        found.setdefault(license, []).append(header)
    named = [(license, name) for license, names in _NAMES.items() for name in names]
    for license, name in [*named, *_versioned_names()]:
        found.setdefault(license, []).extend(f"{lead} {name}." for lead in _LEADS)
    return {license: tuple(dict.fromkeys(texts)) for license, texts in found.items()}


#: Whole texts and notices by licence. Comparison ignores case, punctuation and white space. Empty
#: lines part passages. Words in braces tell a licence from its siblings: they must all be there,
#: with nothing between them.
NOTICES = _notices()

RUN = 3
#: Neighbouring runs of which one is kept; so a common stretch of four words is always found.
WINNOW = 2
#: How far the alignment may stray from its diagonal, in words, and at most half a notice.
BAND = 8
#: Share of a passage's words that must be found.
LEAST_COVERAGE = 0.8
#: Words of a passage; shorter paragraphs are joined to the next.
PASSAGE = 12
#: Words that must be found of a text of several passages, if none of them has words in braces.
LEAST_WORDS = 20
#: One in so many of a passage's fingerprints must lie on about one diagonal. Where a fifth of the
#: words are changed one by one, about two in five still do.
SEEDS = 5

#: ASCII other than digits and letters.
_SEPARATORS = byte_set((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))

MATCH = "struct<license: string, coverage: double, start: bigint, end: bigint>"


def _passages(text: str) -> list[str]:
    """The paragraphs of a text, the short ones joined to the next, or at the end to the one before."""
    out, short = [], ""
    for paragraph in re.split(r"\n\s*\n", text.strip()):
        short = f"{short} {paragraph}".strip()
        if len(short.split()) >= PASSAGE:
            out.append(short)
            short = ""
    if short and out:
        out[-1] += f" {short}"
    return out or [short]


@dataclass
class Index:
    """Passages of notices as word hashes, and where each fingerprint occurs in them."""

    names: list[str]  # of each notice's licence
    sizes: list[int]  # words of each notice
    keyed: list[bool]  # whether a notice has words that must be there
    uses: list[list[tuple[int, int]]]  # notices that hold a passage, and at which word
    words: list[list[int]]
    keys: list[tuple[int, int]]  # first and after the last of a passage's words that must be there
    seeds: list[int]  # fingerprints that must be met
    fingerprints: np.ndarray  # rising
    places: dict[int, list[tuple[int, int]]]

    @classmethod
    def of(cls, notices: dict[str, tuple[str, ...]]) -> Index:
        """Index notices of at least ``RUN`` words; passages that several notices share are held once."""
        names, texts = zip(*((name, t) for name, group in notices.items() for t in group), strict=True)
        parts = [_passages(t) for t in texts]
        number = {p: k for k, p in enumerate(dict.fromkeys(p for group in parts for p in group))}
        w = read_words(pa.array(list(number)), _SEPARATORS, lower=True)
        before, _, rest = zip(*(p.partition("{") for p in number), strict=True)
        inside = [t.partition("}")[0] for t in rest]
        begin, size = (np.diff(read_words(pa.array(t), _SEPARATORS).first).tolist() for t in (before, inside))
        keys = [(a, a + n) for a, n in zip(begin, size, strict=True)]
        places: dict[int, list[tuple[int, int]]] = {}
        met = [0] * len(keys)
        for at, print_ in zip(*(x.tolist() for x in _winnow(w)), strict=True):
            passage = int(np.searchsorted(w.first, at, "right")) - 1
            if size[passage] < RUN:
                places.setdefault(print_, []).append((passage, at - int(w.first[passage])))
                met[passage] += 1
        runs, _ = w.windows(RUN)
        for passage, (a, b) in enumerate(keys):
            if b - a >= RUN:  # the last run that must be there finds the passage
                places.setdefault(int(runs[w.first[passage] + b - RUN]), []).append((passage, b - RUN))
        words = [w.hash[a:b].tolist() for a, b in zip(w.first[:-1], w.first[1:], strict=True)]
        uses: list[list[tuple[int, int]]] = [[] for _ in words]
        sizes = []
        for notice, group in enumerate(parts):
            at = 0
            for p in group:
                uses[number[p]].append((notice, at))
                at += len(words[number[p]])
            sizes.append(at)
        keyed = [any(size[number[p]] for p in group) for group in parts]
        seeds = [max(1, n // SEEDS) for n in met]
        return cls(list(names), sizes, keyed, uses, words, keys, seeds, np.array(sorted(places), np.uint64), places)


@cache
def _standard_index() -> Index:
    """This process's index of ``NOTICES``."""
    return Index.of(NOTICES)


def _winnow(w: Words) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the runs that are the smallest of ``WINNOW`` neighbours."""
    runs, inside = w.windows(RUN)
    at = np.flatnonzero(inside)
    if not len(at):
        return at, runs[at]
    doc, h = w.doc[at], runs[at]
    keep = np.zeros(len(at), bool)
    same = doc[1:] == doc[:-1]
    left = h[:-1] <= h[1:]
    keep[:-1] |= same & left
    keep[1:] |= same & ~left
    alone = np.bincount(doc) == 1
    keep |= alone[doc]
    return at[keep], h[keep]


def _band(notice: list[int]) -> int:
    return min(BAND, len(notice) // 2)


def align(notice: list[int], words: list[int], diagonal: int, key: tuple[int, int] = (0, 0)) -> tuple[int, int, int]:
    """Most words of a notice found in order around a diagonal, and the first and last place.

    ``diagonal`` is where the notice's first word is expected in ``words``. The notice's words from
    ``key[0]`` to before ``key[1]`` must be found next to each other. The result counts matched
    words; without any, or without the key, it is 0 and the places are -1.
    """
    band = _band(notice)
    width = 2 * band + 1
    must, stop = key
    near = range(max(0, diagonal + must - band), diagonal + must + band + 1)
    if stop > must and not any(words[k : k + stop - must] == notice[must:stop] for k in near):
        return 0, -1, -1
    nothing = (0, 0, -1, -1)  # matched, minus the length covered, first, last
    barred = (-len(notice) - 1, 0, -1, -1)  # too little to ever count
    row = [nothing] * (width + 1)
    for i, word in enumerate(notice):
        blank = barred if must <= i and must < stop else nothing
        new = [blank] * (width + 1)
        for b in range(width):
            k = diagonal + i + b - band
            # A word of either side is left out, but none in the key.
            best = blank if must <= i < stop else row[b + 1]
            if b and not must <= i < stop - 1:
                best = max(best, new[b - 1])
            if 0 <= k < len(words) and words[k] == word:
                n, _, first, _ = row[b]
                first = k if first < 0 else first
                best = max(best, (n + 1, first - k, first, k))
            new[b] = best
        row = new
    n, _, first, last = max(row)
    return (n, first, last) if n > 0 else (0, -1, -1)


def _chains(index: Index, notice: int, found: list[tuple[int, int, int, int, bool]]) -> Iterator[tuple[int, float, int, int, int]]:
    """Join a notice's passages that follow each other in order, no farther apart than it is long.

    ``found`` has each passage's first and last place, its word in the notice, its matched words
    and whether it has words that must be there.
    """
    found = sorted(found)
    total: list[int] = []
    back: list[int] = []
    longest = max(last - first for first, last, *_ in found)
    for i, (first, _, at, n, _) in enumerate(found):
        best = (0, -1)
        for j in range(i - 1, -1, -1):
            if first - found[j][0] > index.sizes[notice] + longest:
                break
            if found[j][1] < first <= found[j][1] + index.sizes[notice] and found[j][2] < at:
                best = max(best, (total[j], j))  # of equal chains the nearest
        total.append(best[0] + n)
        back.append(best[1])
    used: set[int] = set()
    for i in sorted(range(len(found)), key=lambda i: -total[i]):
        chain = []
        while i >= 0 and i not in used:
            used.add(i)
            chain.append(found[i])
            i = back[i]
        n = sum(c[3] for c in chain)
        whole = index.sizes[notice]
        if chain and (any(c[4] for c in chain) if index.keyed[notice] else n >= min(LEAST_WORDS, LEAST_COVERAGE * whole)):
            yield n, n / whole, notice, chain[-1][0], chain[0][1]


def _find(index: Index, words: list[int], hits: list[tuple[int, int]]) -> list[tuple[int, float, int, int]]:
    """Notices in one text, from its fingerprint hits (place, fingerprint), best first at each place."""
    seeds: dict[int, list[int]] = {}
    for at, print_ in hits:
        for passage, place in index.places[print_]:
            seeds.setdefault(passage, []).append(at - place)
    parts: dict[int, list[tuple[int, int, int, int, bool]]] = {}
    for passage, diagonals in seeds.items():
        if len(diagonals) < index.seeds[passage]:
            continue
        diagonals.sort()
        notice, key = index.words[passage], index.keys[passage]
        k = 0
        while k < len(diagonals):
            upto = bisect_right(diagonals, diagonals[k] + _band(notice))
            if upto - k < index.seeds[passage]:
                k += 1
                continue
            n, first, last = align(notice, words, diagonals[(k + upto) // 2], key)
            if n >= LEAST_COVERAGE * len(notice):
                for use, at in index.uses[passage]:
                    parts.setdefault(use, []).append((first, last, at, n, key[1] > key[0]))
            k = upto
    found = [chain for notice, group in parts.items() for chain in _chains(index, notice, group)]
    # Where notices overlap, the one with more matched words stands, then the more complete one. A
    # part that several licences share can't tell them apart, so it stands for each of them.
    # So spans kept are equal or apart, and only the last one that starts by a new one's end can touch it.
    starts: list[int] = []
    kept: dict[int, list[tuple[int, float, int, int]]] = {}
    for n, coverage, notice, first, end in sorted(found, key=lambda f: (-f[0], -f[1], f[2], f[3])):
        near = bisect_right(starts, end) - 1
        over = kept[starts[near]] if near >= 0 and kept[starts[near]][0][3] >= first else []
        shared = all(
            k[1] < LEAST_COVERAGE and k[2:] == (first, end) and round(k[1] * index.sizes[k[0]]) == n and index.names[k[0]] != index.names[notice]
            for k in over
        )
        if shared:
            if not over:
                starts.insert(near + 1, first)
            kept.setdefault(first, []).append((notice, coverage, first, end))
    return [f for first in starts for f in kept[first]]


def scan_licenses(docs: DataFrame, notices: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """One row per document: its id and the licences and notices found in it, in order.

    Each has the licence, the share of the words of its text or notice found, and the offsets of the
    first and after the last of them in the text. A part that several licences share is given for each
    of them. ``docs`` holds ``doc_id`` and ``text``; other columns are
    ignored. Null and empty texts have none; repeated rows each get their row.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = Index.of(notices) if notices else _standard_index()
        kind = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            for part in chunks(batch, "text"):
                w = read_words(part.column("text"), _SEPARATORS, lower=True)
                runs, inside = w.windows(RUN)
                # All runs are looked up, so any fingerprint of a notice in a text is met.
                k = np.searchsorted(index.fingerprints, runs).clip(max=len(index.fingerprints) - 1)
                at = np.flatnonzero(inside & (index.fingerprints[k] == runs))
                found: list[list[dict]] = [[] for _ in range(part.num_rows)]
                docs_hit, starts = np.unique(np.searchsorted(w.first, at, "right") - 1, return_index=True)
                for doc, hits in zip(docs_hit.tolist(), np.split(at, starts[1:]) if len(at) else [], strict=True):
                    a, b = int(w.first[doc]), int(w.first[doc + 1])
                    places = list(zip((hits - a).tolist(), runs[hits].tolist(), strict=True))
                    origin = int(w.offsets[doc])
                    for notice, coverage, first, last in _find(index, w.hash[a:b].tolist(), places):
                        # Offsets count characters, not bytes.
                        start = len(w.data[origin : w.start[a + first]].tobytes().decode())
                        size = len(w.data[w.start[a + first] : w.end[a + last]].tobytes().decode())
                        found[doc].append({"license": index.names[notice], "coverage": coverage, "start": start, "end": start + size})
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found, kind)], ["doc_id", "licenses"])

    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id bigint, licenses array<{MATCH}>")
