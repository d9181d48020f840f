"""Personal data in texts: emails, IP addresses, card and phone numbers, and further numbers found by their form.

Fixed patterns find what has a strict format.  A linear-chain conditional
random field over word shapes, trained on a small labelled table, adds numbers
that are personal by form and surroundings: social security numbers, bank
accounts and phone numbers without a country code.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame

from starsieve.llm.sequence_model import ChainModel
from starsieve.llm.spans import scan_texts

BASE_KINDS = ("email", "ip", "card", "phone")
DECODED_WORDS = 4096  # words of runs, padding included, that are decoded together

KINDS = (*BASE_KINDS, "ssn", "iban", "local_phone")

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
# Letters of scripts that are written without spaces or join endings to numbers: Thai to Khmer, kana, Han, Hangul, full-width forms.
_UNSPACED = "\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3001-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uAC00-\uD7AF\uFF00-\uFFEF"
_JOINED = re.compile(f"[{_UNSPACED}]")
_TOKEN = re.compile(rf"[^\s:=<>{_UNSPACED}]+|[{_UNSPACED}]+")
_EDGE = re.compile(r"[(\[\"']*(.*?)[.,;:!?\"'\])]*$", re.DOTALL)

# Made-up examples; [kind ...] marks a span of that kind.
EXAMPLES = (
    "her social security number is [ssn 219-45-6780] and it is valid",
    "SSN [ssn 078-05-1120] on file", "ssn: [ssn 457-55-5462], please check", "taxpayer [ssn 321-54-9876] filed late",
    "the number [ssn 543-21-9870] belongs to him", "applicant id [ssn 612-34-5678] was confirmed", "with [ssn 402-11-7345] as his number",
    "transfer to [iban DE89 3704 0044 0532 0130 00] by friday", "iban [iban GB29 NWBK 6016 1331 9268 19] please",
    "account [iban FR14 2004 1010 0505 0001 3007 606] in paris", "pay into [iban ES91 2100 0418 4502 0005 1332] today",
    "konto [iban DE12 5001 0517 0648 4898 90] bei der bank", "the iban is [iban NL91 ABNA 0417 1643 00] and no other",
    "iban [iban DE89370400440532013000] is hers", "to [iban FR1420041010050500013007606] at once", "cuenta [iban ES9121000418450200051332] de ana",
    "iban [iban GB29NWBK60161331926819] please", "pay to [iban NL91ABNA0417164300] today", "conto [iban IT60X0542811101000000123456] di anna",
    "iban=[iban BE68539007547034]", "account: [iban IE29AIBK93115212345678], thanks", "rib [iban FR7630006000011234567890189] svp", "send to [iban MT84MALT011000012345MTLCAST001S] now",
    "ssn=[ssn 318-22-4471]", "<td>[ssn 527-81-3306]</td>", "号码是[ssn 431-66-2095]，请确认",
    "call me at [local_phone 555-867-5309] tonight", "phone [local_phone (212) 555-0143] after six", "tel [local_phone 415-555-2671] or write",
    "fax [local_phone (650) 555-0199] is broken", "reach her on [local_phone 303-555-0188] any day", "office: [local_phone (503) 555-0110], ask for him",
    "my cell is [local_phone 917-555-0175] now", "dial [local_phone (808) 555-0133] from there",
    # Numbers that are not personal.
    "in 2019 there were 14 of them", "the total was 1,250 euros for 3 nights", "version 2.10.4 came out on 2021-03-15", "on 12/05/1998 the 2 firms merged",
    "see pages 112-118 of volume 4", "order 4412-889 has 3 items", "between 1914-1918 and 1939-1945 it closed", "room 101 at 9:30 on may 5",
    "card 4111 1111 1111 1111 was declined", "number 4929348385146306 is in use", "isbn 978-3-16-148410-0 is sold out", "about 3.5 % of 20 000 people",
    "call +1 (017) 555-7713 now", "host 192.168.10.24 is down", "at 12:45:10 the 7th run ended", "flight LH 4512 to gate B22 at 0615",
    "key 04dbebab91ab85687d33eeaaf9ac699e1188f962 expired", "part A4-889-X2 costs 45.00", "score 3-2-1 after 90 minutes", "article 5 section 12 of 1998",
    "mail a.34@mail7.example.com for more", "lot 88-12-445 was sold for 12 000", "tel. und fax im 2 stock", "code 12-34 and 56-78 work",
    "at 10:45 and 11:30", "width=200 height=35", "<td>45</td><td>1998</td>", "共有3500人在2019年", "id=4471-22", "model AB12CD34 and SN2044871 ship",
    "commit a94a8fe5ccb19ba61c4c0873d391e987982fbbd3 broke it", "ref 12-345-6789 and 1234-56-789", "file img20190412x2.png is 20kb", "sku 88-123-4567-1 sold",
    "2021-03-15T10:45:10Z started", "id 550e8400-e29b-41d4-a716-446655440000 is new", "host 10.20.30.40 and 126.40.69.100 answer", "<a href=/p/2019/07/item-4471.html>",
)


def shape(word: str) -> str:
    """A word's form: digits by the length of their run (9 and more alike), letters as x or X, other characters as they are."""
    word = re.sub(r"[0-9]+", lambda m: "\0" + str(min(len(m[0]), 9)), word[:64])
    word = re.sub(r"[^\W\d_]+", lambda m: "X" if m[0].isupper() else "x", word)
    return word.replace("\0", "")


def outline(word: str) -> str:
    """A coarser form that unseen words share with known ones: the kinds of the first five characters, and the length in fives."""
    start = "".join("9" if c.isdigit() else ("X" if c.isupper() else "x") if c.isalpha() else "-" for c in word[:5])
    return f"{start} {min(len(word) // 5, 7)} {word.isalnum()}"


def _word_start(text: str, at: int, end: int) -> int:
    """Where the word that ends at ``end`` starts, not before ``at``."""
    joined = end > at and bool(_JOINED.match(text[end - 1]))
    while end > at and not _between(text[end - 1]) and bool(_JOINED.match(text[end - 1])) == joined:
        end -= 1
    return end


def _between(char: str) -> bool:
    return char.isspace() or char in ":=<>"


def digit_runs(text: str) -> list[list[tuple[int, int]]]:
    """Runs of words with a digit, each with the word before and after it: everything that a personal number can touch."""
    runs: list[list[tuple[int, int]]] = []
    at = 0
    while (digit := _DIGIT.search(text, at)) is not None:
        start = _word_start(text, at, digit.end())
        words = []
        end = start
        while end > at and _between(text[end - 1]):
            end -= 1
        before = _word_start(text, at, end)
        if before < end:
            words.append((before, end))
        for word in _TOKEN.finditer(text, start):
            words.append(word.span())
            at = word.end()
            if not _DIGIT.search(text, *word.span()):
                break
        runs.append(words)
    return runs


def _core(text: str, span: tuple[int, int]) -> tuple[int, int]:
    """A word's span without quotes, brackets and punctuation around it; an opening bracket of an area code stays."""
    m = _EDGE.match(text, *span)
    start, end = m.span(1) if m[1] else span
    if text[start - 1:start] == "(" and start > span[0] and text[end:end + 1] == ")":
        return start - 1, end + 1
    return start, end


class Tagger:
    """The trained field: turns digit runs into spans of personal numbers."""

    def __init__(self, examples: tuple[str, ...] = EXAMPLES):
        kinds = KINDS[len(BASE_KINDS):]
        self.labels = ["", *(f"{place}{kind}" for kind in kinds for place in "BI")]
        self.ids: dict[tuple[int, str], int] = {}
        sequences, truths = [], []
        for example in examples:
            text, marks = self._unmarked(example)
            for run in digit_runs(text):
                words = [_core(text, w) for w in run]
                truth = []
                for start, end in words:
                    kind, first = next(((k, s) for k, s, e in marks if s <= start and end <= e), ("", 0))
                    truth.append(self.labels.index(kind and ("B" if start == first else "I") + kind))
                sequences.append(self._features([text[s:e] for s, e in words], learn=True))
                truths.append(truth)
        self.model = ChainModel(len(self.ids) + 1, len(self.labels))
        features, sizes = self._padded(sequences)
        labels = np.zeros(features.shape[:2], np.int64)
        for row, truth in zip(labels, truths):
            row[:len(truth)] = truth
        self.model.fit(features, sizes, labels)
        self.model.emit[0] = 0

    @staticmethod
    def _unmarked(example: str) -> tuple[str, list[tuple[str, int, int]]]:
        text, marks = "", []
        for plain, kind, span in re.findall(r"([^\[]*)(?:\[(\w+) ([^\]]*)\])?", example):
            text += plain
            if kind:
                marks.append((kind, len(text), len(text) + len(span)))
                text += span
        return text, marks

    def _features(self, words: list[str], learn: bool = False) -> list[list[int]]:
        """Ids of each word's own shape, its neighbours', the pair with the next, its outline and what all words share; 0 for what was not seen in training."""
        around = ["^", *map(shape, words), "$"]
        rows = []
        for i in range(1, len(around) - 1):
            keys = [(0, around[i]), (1, around[i - 1]), (2, around[i + 1]), (3, around[i] + " " + around[i + 1]),
                    (4, outline(words[i - 1])), (5, "")]
            rows.append([self.ids.setdefault(k, len(self.ids) + 1) if learn else self.ids.get(k, 0) for k in keys])
        return rows

    @staticmethod
    def _padded(sequences: list[list[list[int]]]) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.array([len(s) for s in sequences])
        features = np.zeros((len(sequences), sizes.max(), len(sequences[0][0])), np.int64)
        for row, sequence in zip(features, sequences):
            row[:len(sequence)] = sequence
        return features, sizes

    def find(self, texts: list[str]) -> list[list[tuple]]:
        """Per text the personal numbers as (kind, start, end, base, score)."""
        found: list[list[tuple]] = [[] for _ in texts]
        runs = []
        for i, text in enumerate(texts):
            for run in digit_runs(text):
                words = [_core(text, w) for w in run]
                runs.append((i, words, self._features([text[s:e] for s, e in words])))
        runs.sort(key=lambda run: len(run[1]))  # neighbours have about the same length, so padding stays small
        while runs:
            # As many as fit when padded to the longest one.  That is the last, so a long run is decoded by itself.
            some = runs[-max(1, DECODED_WORDS // len(runs[-1][1])):]
            del runs[-len(some):]
            for (i, words, _), row in zip(some, self.model.decode(*self._padded([r[2] for r in some]))):
                current = None
                for (start, end), label in zip(words, row):
                    name = self.labels[label]
                    if name.startswith("I") and current and current[0] == name[1:]:
                        current[2] = end
                        continue
                    if current:
                        found[i].append((*current, False, 1.0))
                    current = [name[1:], start, end] if name.startswith("B") else None
                if current:
                    found[i].append((*current, False, 1.0))
        return found


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)
    return sum(doubled[int(c)] if i % 2 else int(c) for i, c in enumerate(reversed(digits))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def base_spans_in(text: str) -> list[tuple]:
    """Emails, IP addresses, card and phone numbers, each kind leftmost first and without overlaps."""
    spans, last = [], 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            last = m.end()
            spans.append(("email", start, last))
    if _DIGIT.search(text):
        spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in m[0].split("."))]
        spans += [("card", *m.span()) for m in _CARD.finditer(text) if 16 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
        spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return [(*span, True, 1.0) for span in spans]


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", examples: tuple[str, ...] = EXAMPLES) -> DataFrame:
    """Per document: id and spans, by kind and then start.

    A null text is empty and has no spans.  A number found by its form is left
    out where it touches a base span.  Repeated documents each get a row.
    """
    tagger = Tagger(examples)

    def find(texts):
        found = []
        for text, extra in zip(texts, tagger.find(texts)):
            base = base_spans_in(text)
            extra = [s for s in extra if not any(s[1] < b[2] and b[1] < s[2] for b in base)]
            found.append(sorted(base + extra, key=lambda s: (KINDS.index(s[0]), s[1])))
        return found

    return scan_texts(docs, find, id_col, text_col)
