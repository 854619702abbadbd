"""License scan: license phrases, and license templates compiled into token automata.

A template is plain license wording with markup: text between `<<beginOptional>>` and `<<endOptional>>` may be
missing, and `<<var;words=N>>` stands for up to N words of any kind (names, years, places). The automaton accepts a
text that has every mandatory word of the template in order with nothing between them but what the markup allows.

Words are lower-cased runs of letters, digits and characters beyond ASCII, so case, punctuation and line breaks
never matter. A null or empty text has no words and no labels. Repeated rows get equal results.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from queuewise.llm.texts import as_bytes, read_table, slices

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_MARKUP = re.compile(r"<<(beginOptional|endOptional|var;words=\d+)>>")

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

_BSD_CONDITIONS = """
        Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met: <<var;words=1>> Redistributions of source code must retain the above
        copyright notice, this list of conditions and the following disclaimer. <<var;words=1>> Redistributions in
        binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in
        the documentation and/or other materials provided with the distribution."""
_BSD_DISCLAIMER = """
        THIS SOFTWARE IS PROVIDED BY <<var;words=12>> "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT
        LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO
        EVENT SHALL <<var;words=12>> BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
        CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
        DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT,
        STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
        SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

# Labels that end in -text stand for the whole license, from its grant to the end of its disclaimer; the others for notices.
TEMPLATES = {
    "mit-text": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice <<beginOptional>>(including the next
        paragraph)<<endOptional>> shall be included in all copies or substantial portions of the Software.
        THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
        THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
        <<var;words=12>> BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
        OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
        SOFTWARE.""",
    "isc-text": """
        Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this software for any
        purpose with or without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.
        THE SOFTWARE IS PROVIDED "AS IS" AND <<var;words=12>> DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
        INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL <<var;words=12>> BE LIABLE FOR
        ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE,
        DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN
        CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    "bsd-2-clause-text": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "bsd-3-clause-text": _BSD_CONDITIONS + """
        <<var;words=1>> Neither the name of <<var;words=12>> nor the names of <<var;words=4>> contributors may be used to
        endorse or promote products derived from this software without specific prior written permission."""
                         + _BSD_DISCLAIMER,
    "apache-2.0": """
        Licensed under <<beginOptional>>the terms of<<endOptional>> the Apache License, Version 2.0""",
    "gpl-3.0": """
        licensed under <<beginOptional>>the terms of<<endOptional>> <<beginOptional>>version 3 of<<endOptional>> the
        GNU General Public License <<beginOptional>>as published by the Free Software Foundation<<endOptional>>
        <<beginOptional>>either<<endOptional>> version 3""",
    "cc-by-4.0": "licensed under <<var;words=4>> CC BY 4.0",
    "cc-by-nc-4.0": "licensed under <<var;words=4>> CC BY-NC 4.0",
    "cc-by-sa-4.0": "licensed under <<var;words=4>> CC BY-SA 4.0",
    "mit": "<<beginOptional>>is<<endOptional>> released under <<beginOptional>>the terms of<<endOptional>> the MIT License",
}


def words_of(text: bytes) -> list[bytes]:
    return _WORD.findall(text.lower())


@dataclass
class TokenAutomaton:
    """States joined by word steps, steps for any word, and free steps; the last state accepts."""

    steps: list[dict[bytes, int]] = field(default_factory=lambda: [{}])
    free: list[list[int]] = field(default_factory=lambda: [[]])
    any_word: list[int | None] = field(default_factory=lambda: [None])
    mandatory: set[bytes] = field(default_factory=set)

    @classmethod
    def compile(cls, template: str) -> TokenAutomaton:
        machine, open_groups = cls(), []
        for k, part in enumerate(_MARKUP.split(template)):
            if k % 2 == 0:
                for word in words_of(part.encode()):
                    before = len(machine.steps) - 1
                    machine.steps[before][word] = machine._new_state()
                    if not open_groups:
                        machine.mandatory.add(word)
            elif part == "beginOptional":
                open_groups.append(len(machine.steps) - 1)
                machine.free[-1].append(machine._new_state())
            elif part == "endOptional":
                machine.free[-1].append(end := machine._new_state())
                machine.free[open_groups.pop()].append(end)
            else:
                passed = [len(machine.steps) - 1]
                for _ in range(int(part.rpartition("=")[2])):
                    before = len(machine.steps) - 1
                    machine.any_word[before] = machine._new_state()
                    passed.append(len(machine.steps) - 1)
                end = machine._new_state()
                for state in passed:
                    machine.free[state].append(end)
        return machine

    def _new_state(self) -> int:
        self.steps.append({})
        self.free.append([])
        self.any_word.append(None)
        return len(self.steps) - 1

    def _with_free_steps(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            for state in self.free[todo.pop()]:
                if state not in states:
                    states.add(state)
                    todo.append(state)
        return states

    def end_of_match(self, words: list[bytes], start: int) -> int | None:
        """Where the shortest accepted run of words that begins at `start` ends."""
        states = self._with_free_steps({0})
        for at in range(start, len(words)):
            after = {self.steps[s][words[at]] for s in states if words[at] in self.steps[s]}
            after |= {self.any_word[s] for s in states if self.any_word[s] is not None}
            states = self._with_free_steps(after)
            if len(self.steps) - 1 in states:
                return at + 1
            if not states:
                return None
        return None

    def first_words(self) -> set[bytes]:
        return {word for s in self._with_free_steps({0}) for word in self.steps[s]}


class LicenseScanner:
    def __init__(self, phrases: dict[str, str], templates: dict[str, str]) -> None:
        self.phrases = [(words_of(p.encode()), label) for p, label in phrases.items()]
        self.machines = [(TokenAutomaton.compile(t), label) for label, t in templates.items()]
        self.machines = [(m, label, m.first_words()) for m, label in self.machines]

    def phrase_places(self, text: bytes, words: list[bytes]) -> list[tuple[int, int, str]]:
        places = []
        for phrase, label in self.phrases:
            if all(word in text for word in phrase):
                places += [(at, at + len(phrase), label) for at, word in enumerate(words)
                           if word == phrase[0] and words[at:at + len(phrase)] == phrase]
        return places

    def template_places(self, text: bytes, words: list[bytes]) -> list[tuple[int, int, str]]:
        places = []
        for machine, label, first in self.machines:
            if all(word in text for word in machine.mandatory):
                ends = ((at, machine.end_of_match(words, at)) for at, word in enumerate(words) if word in first)
                places += [(at, end, label) for at, end in ends if end is not None]
        return places


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  phrases: dict[str, str] | None = None, templates: dict[str, str] | None = None) -> DataFrame:
    """License phrases and templates in every document.

    `n_base`, `first_word` and `last_word` count and place the phrases; `labels` joins the labels of phrases and
    templates; `template_spans` has where each accepted template starts and ends, in words. `score` is 1 for a
    document with an accepted template, 0.5 for one with phrases only, else 0.
    """
    scanner = LicenseScanner(phrases or PHRASES, templates or TEMPLATES)

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for text in map(bytes.lower, batch.column("text").to_pylist()):
                words = _WORD.findall(text)
                base, full = scanner.phrase_places(text, words), scanner.template_places(text, words)
                labels = {label for *_, label in base}
                rows.append((len(words), len(base), min(base)[0] if base else None, max(base)[0] if base else None,
                             ",".join(sorted(labels)), ",".join(sorted(labels | {label for *_, label in full})),
                             1.0 if full else 0.5 if base else 0.0,
                             [{"label": label, "start": at, "end": end} for at, end, label in sorted(full)]))
            types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), spans]
            columns = zip(*rows, strict=True) if rows else [[]] * len(types)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(c, t) for c, t in zip(columns, types, strict=True)]], names)

    spans = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score",
             "template_spans"]
    texts = as_bytes(docs, id_column, text_column)
    return texts.mapInArrow(
        scanned, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, n_words long, n_base long, "
        "first_word long, last_word long, base_labels string, labels string, score double, "
        "template_spans array<struct<label: string, start: long, end: long>>")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The license scan over the whole documents table."""
    return scan_licenses(read_table(spark, folder, "documents"))
