"""Main text of web pages by a linear-chain conditional random field.

A page becomes the sequence of its leaf blocks: the runs of text between the
starts and ends of block elements.  Each block has features of its ancestors
(their tags, and the words of their classes and ids) and of its text.  The
field scores each block as main text or not and each step from block to block,
and the Viterbi algorithm finds the best labelling of the page.  It is trained
on labelled pages, see ``labelled_pages``.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt "
    "fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html iframe label legend li "
    "main menu nav ol option p pre search section select summary table tbody td textarea tfoot th "
    "thead tr ul".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is no text of the page.  A head is none of them: all
# that it can hold is void or hidden itself, and anything else ends it.
HIDDEN_TAGS = frozenset("noscript script style svg template title".split())
# Elements that a new one of the same group ends, up to the nearest container.
SIBLINGS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
            "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
CONTAINERS = frozenset("ul ol dl table select body".split())

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9-]*)"
                    r"((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Block:
    text: str
    features: frozenset[str]      # of the ancestors
    tag: str
    linked: int                   # characters inside links
    mark: str | None = None       # ``data-main`` of the nearest ancestor that has it

    def all_features(self) -> list[str]:
        n = len(self.text)
        return ["bias", *self.features, f"in:{self.tag}", f"length:{min(n, 400).bit_length()}",
                f"linked:{min(3, 4 * self.linked // max(1, n))}",
                *(["copyright"] if "\xa9" in self.text else [])]


def leaf_blocks(html: str) -> list[Block]:
    """The blocks with text of a page, in order; white space in a block is
    one space, and character references are decoded."""
    blocks: list[Block] = []
    # Open elements: tag, ancestor features with its own, nearest mark, nearest
    # block; and how many of each tag are open, so that a page with very many open
    # elements need not be walked for each of its parts.
    stack: list[tuple[str, frozenset[str], str | None, str]] = [("", frozenset(), None, "")]
    opened: Counter[str] = Counter()
    text: list[str] = []
    linked, hidden, at = 0, "", 0

    def end_block() -> None:
        nonlocal linked
        joined = " ".join("".join(text).split())
        if joined:
            _, above, mark, block = stack[-1]
            blocks.append(Block(joined, above, block, linked, mark))
        text.clear()
        linked = 0

    def close(position: int) -> None:
        opened.subtract(t for t, *_ in stack[position:])
        del stack[position:]

    def pop(position: int) -> None:
        if any(t in BLOCK_TAGS for t, *_ in stack[position:]):
            end_block()
        close(position)

    while at < len(html):
        m = _TOKEN.search(html, at)
        plain = unescape(html[at:m.start() if m else len(html)])
        if plain and not hidden:
            text.append(plain)
            if opened["a"]:
                linked += len(plain)
        if not m:
            break
        at = m.end()
        tag = (m[2] or "").lower()
        if not tag or tag == "head":
            continue
        if hidden:
            if m[1] and tag == hidden:
                hidden = ""
            continue
        if m[1]:
            found = opened[tag] and next(i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag)
            if found:
                pop(found)
            elif tag in BLOCK_TAGS:
                end_block()
        elif tag == "svg" and m[3].endswith("/"):
            continue             # only in such markup does "/>" end an element
        elif tag in HIDDEN_TAGS:
            hidden = tag
            if tag in ("script", "style"):
                end = re.compile(f"</{tag}", re.I).search(html, at)
                at = end.start() if end else len(html)
        elif tag in VOID_TAGS:
            if tag == "hr":
                end_block()
            elif tag == "br":
                text.append(" ")
        else:
            if tag in BLOCK_TAGS:
                end_block()
                ends = SIBLINGS.get(tag, {"p"})
                for i in range(len(stack) - 1, 0, -1) if any(opened[t] for t in ends) else ():
                    if stack[i][0] in ends:
                        close(i)
                        break
                    if stack[i][0] in CONTAINERS or stack[i][0] in BLOCK_TAGS and tag not in SIBLINGS:
                        break
            words = {f"tag:{tag}"} if tag in BLOCK_TAGS else set()
            for names in _NAMES.findall(m[3]):
                words.update(f"name:{w.lower()}" for w in _NAME_WORD.findall("".join(names)))
            mark = re.search(r'data-main="(\w+)"', m[3])
            _, above, old, block = stack[-1]
            stack.append((tag, above | words if words else above, mark[1] if mark else old,
                          tag if tag in BLOCK_TAGS else block))
            opened[tag] += 1
    end_block()
    return blocks


@dataclass
class Field:
    """Weights of a trained field: for each feature the advantage of main
    text, and the score of each step between labels."""
    weights: dict[str, float]
    steps: np.ndarray

    def label(self, blocks: list[Block]) -> list[bool]:
        """The best labelling (Viterbi)."""
        (oo, om), (mo, mm) = self.steps.tolist()
        other = main = 0.0
        back = []
        for i, b in enumerate(blocks):
            score = sum(self.weights.get(f, 0.0) for f in b.all_features())
            if i:
                back.append((mo + main > oo + other, mm + main >= om + other))
                other, main = max(oo + other, mo + main), max(om + other, mm + main)
            main += score
        out = [main > other]
        for from_main in reversed(back):
            out.append(from_main[out[-1]])
        return out[::-1] if blocks else []

    def main_text(self, html: str) -> str:
        blocks = leaf_blocks(html)
        return "\n".join(b.text for b, keep in zip(blocks, self.label(blocks)) if keep)


def train(pages: list[str], rounds: int = 150, rate: float = 0.1, penalty: float = 1e-4) -> Field:
    """Fit a field to pages whose main text stands in elements marked
    ``data-main="yes"`` (and parts that are none in ``"no"``) by gradient
    steps on the conditional log-likelihood."""
    rows = [r for r in map(leaf_blocks, pages) if r]
    names = sorted({f for r in rows for b in r for f in b.all_features()})
    column = {f: i for i, f in enumerate(names)}
    n, longest = len(rows), max(map(len, rows))
    x = np.zeros((n, longest, len(names)), dtype=np.float32)
    y = np.zeros((n, longest), dtype=int)
    there = np.zeros((n, longest), dtype=bool)
    for i, r in enumerate(rows):
        for j, b in enumerate(r):
            x[i, j, [column[f] for f in b.all_features()]] = 1
            y[i, j], there[i, j] = b.mark == "yes", True
    flat = x.reshape(-1, len(names))
    w, steps = np.zeros(len(names)), np.zeros((2, 2))
    seen = np.zeros((2, 2))
    np.add.at(seen, (y[:, :-1][there[:, 1:]], y[:, 1:][there[:, 1:]]), 1)
    mean, square = [np.zeros_like(w), np.zeros_like(steps)], [np.zeros_like(w), np.zeros_like(steps)]

    def log_sum(a: np.ndarray, axis: int) -> np.ndarray:
        top = a.max(axis=axis, keepdims=True)
        return (top + np.log(np.exp(a - top).sum(axis=axis, keepdims=True))).squeeze(axis)

    for t in range(1, rounds + 1):
        score = np.stack([np.zeros((n, longest)), (flat @ w).reshape(n, longest)], axis=2)
        ahead, behind = score.copy(), np.zeros_like(score)
        for j in range(1, longest):
            go = score[:, j] + log_sum(ahead[:, j - 1, :, None] + steps, 1)
            ahead[:, j] = np.where(there[:, j, None], go, ahead[:, j - 1])
        for j in range(longest - 2, -1, -1):
            go = log_sum(steps + (score[:, j + 1] + behind[:, j + 1])[:, None, :], 2)
            behind[:, j] = np.where(there[:, j + 1, None], go, 0)
        whole = log_sum(ahead[:, -1], 1)
        chance = np.exp(ahead[:, :, 1] + behind[:, :, 1] - whole[:, None])
        both = np.exp(ahead[:, :-1, :, None] + steps + (score + behind)[:, 1:, None, :]
                      - whole[:, None, None, None])
        grads = [flat.T @ np.where(there, y - chance, 0).ravel() / n - penalty * w,
                 (seen - both[there[:, 1:]].sum(axis=0)) / n - penalty * steps]
        for i, (value, g) in enumerate(zip((w, steps), grads)):
            mean[i] = 0.9 * mean[i] + 0.1 * g
            square[i] = 0.999 * square[i] + 0.001 * g * g
            value += rate * (mean[i] / (1 - 0.9 ** t)) / (np.sqrt(square[i] / (1 - 0.999 ** t)) + 1e-8)
    return Field(dict(zip(names, w.tolist())), steps)


def main_text(html: F.Column, field: Field) -> F.Column:
    """Column with the main text of a page: its blocks in order, one a line.
    Null or empty html, and a page without main text, give an empty text."""
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([field.main_text(p.as_py() or "") for p in pages], pa.string())
    return F.arrow_udf(extract, T.StringType()).asNondeterministic()(html)
