"""Label the blocks of a page as article text or not with a bidirectional LSTM.

Each block is seen as its tag path and its words, both hashed into embeddings, and
a few measures.  One LSTM reads the page's blocks forwards and one backwards, so a
block is judged in the light of the whole page.  The network is trained on pages
composed for the purpose, in which the role of every block is known.
"""

from __future__ import annotations

import random
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa

from claimsmith.llm import words
from claimsmith.llm.blocks import Block, page_blocks
from claimsmith.llm.labelled import Adam, sigmoid

PATH_BITS, WORD_BITS = 12, 12
PATH_SIZE, WORD_SIZE, MEASURES, HIDDEN = 16, 6, 4, 12
TRAINING_PAGES = 900
#: Words of fewer training pages keep a zero embedding: only phrases that pages share say anything.
_TELLING_PAGES = 25
_EPOCHS = 8
_BATCH = 30
#: Pages scored together; they are grouped by their number of blocks.
_PAGES_AT_ONCE = 256

#: Container names and opening phrases of what surrounds an article, by kind.
SURROUNDINGS = {
    "menu": (["nav", "div.nav", "div.menu", "ul.navbar", "div.breadcrumb", "div#navigation"], ["Home", "About us", "Contact"]),
    "header": (["header", "div.header", "div#masthead", "div.top-bar", "div.site-title", "div.logo"], ["Welcome to"]),
    "footer": (["footer", "div.footer", "div#footer", "div.copyright", "div.bottom-links"], ["© 2024", "All rights reserved.", "Privacy policy"]),
    "sidebar": (["aside", "div.sidebar", "div#sidebar", "div.widget", "div.related-posts", "section.recommended", "div.tags"], ["Related articles", "Most read", "Popular"]),
    "notice": (["div.notice", "div.cookie-banner", "div.alert", "div#consent", "div.gdpr", "div.message"], ["We use cookies", "Please accept", "Your browser"]),
    "advert": (["div.ad", "div.ads", "div.advert", "div.banner", "div.sponsored", "div.promo", "div.advertisement"], ["Advertisement", "Sponsored", "Buy now"]),
    "form": (["form", "div.newsletter", "div.subscribe", "form.search", "div.login", "div.signup"], ["Subscribe to our newsletter", "Your email", "Sign in", "Search"]),
    "comments": (["div.comments", "section#comments", "div.comment-list", "ol.comments", "div.replies", "div.disqus-thread"], ["Reply", "says:", "Leave a comment", "3 comments"]),
    "share": (["div.share", "div.social", "ul.share-buttons"], ["Share this", "Tweet", "Follow us"]),
}
_ARTICLE = ["article", "main", "div.content", "div.post", "div.entry", "div.article-body", "div#main", "div.story", "section.text", "div"]


def _element(name: str, inner: str) -> str:
    tag, mark, value = name.partition("#") if "#" in name else name.partition(".")
    attribute = f' {"id" if mark == "#" else "class"}="{value}"' if value else ""
    return f"<{tag}{attribute}>{inner}</{tag}>"


def composed_page(dice: random.Random) -> tuple[str, str]:
    """A page of invented words and its article text, blocks joined by line feeds."""
    letters = dice.choice(["abcdefghijklmnoprstuvw", "aeioulnrstéèàçêu", "aeiounrstchgäöüß", "aeioulnrsdcñóíá", "абвгдежзиклмнопрсту"])

    def sentence(least: int, most: int) -> str:
        return " ".join("".join(dice.choices(letters, k=dice.randint(2, 9))) for _ in range(dice.randint(least, most))).capitalize() + "."

    def paragraph() -> str:
        return " ".join(sentence(2, 14) for _ in range(dice.choice([1, 1, 2, 4, 8])))

    def surrounding(kind: str) -> str:
        names, phrases = SURROUNDINGS[kind]
        items = [dice.choice(phrases)] if dice.random() < 0.5 else []
        items += [paragraph() if kind in ("advert", "notice", "comments", "sidebar", "footer") and dice.random() < 0.7 else sentence(1, 3) for _ in range(dice.randint(1, 5))]
        shape = dice.choice(["li", "p", "plain", "div"]) if kind != "menu" else "li"
        if kind in ("menu", "share") or dice.random() < 0.2:
            items = [f'<a href="/x">{x}</a>' for x in items]
        inner = "<br>".join(items) if shape == "plain" else "".join(f"<{shape}>{x}</{shape}>" for x in items)
        return _element(dice.choice(names), f"<ul>{inner}</ul>" if shape == "li" else inner)

    article, text = [], []
    if dice.random() < 0.8:
        text.append(sentence(2, 9))
        article.append(f"<h1>{text[-1]}</h1>")
    for _ in range(dice.choice([1, 2, 4, 7, 12, 30])):
        if dice.random() < 0.12:
            article.append(surrounding(dice.choice(["advert", "share", "sidebar", "form", "notice"])))
        text.append(paragraph())
        article.append(_element(dice.choice(["p"] * 8 + ["h2", "li", "blockquote", "div"]), f"<b>{text[-1]}</b>" if dice.random() < 0.2 else text[-1]))
    if dice.random() < 0.15:
        article.append(surrounding("comments"))
    body = "".join(article)
    for _ in range(dice.choice([1, 1, 1, 2])):
        body = _element(dice.choice(_ARTICLE), body)
    before = [surrounding(k) for k in ("header", "menu", "notice", "advert", "form", "sidebar") if dice.random() < 0.45]
    after = [surrounding(k) for k in ("share", "sidebar", "comments", "advert", "form", "notice", "footer") if dice.random() < 0.45]
    head = f"<head><title>{text[0]}</title></head>" if dice.random() < 0.9 else ""
    page = "".join([*before, body, *after])
    return f"<html>{head}<body>{_element('div.wrapper', page) if dice.random() < 0.3 else page}</body></html>", "\n".join(text)


@lru_cache(maxsize=100_000)
def _path_bucket(name: str) -> int:
    return zlib.crc32(name.encode()) >> (32 - PATH_BITS)


class _Inputs:
    """Hashed parts of the blocks of some pages, in one row."""

    def __init__(self, pages: list[list[Block]]):
        blocks = [b for page in pages for b in page]
        self.sizes = np.array([len(page) for page in pages], np.int64)
        names = [[_path_bucket(n) for n in b.path] or [0] for b in blocks]
        self.path_owner = np.repeat(np.arange(len(blocks)), [len(n) for n in names])
        self.paths = np.array([n for own in names for n in own], np.int64)
        hashes, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for chunk in words.chunks(pa.array([b.text for b in blocks], pa.large_string())):
            hashes.append(chunk.hashes)
            counts.append(np.diff(chunk.word_bounds))
        self.words = (np.concatenate(hashes) >> np.uint64(64 - WORD_BITS)).astype(np.int64)
        self.word_counts = np.concatenate(counts)
        self.word_owner = np.repeat(np.arange(len(blocks)), self.word_counts)
        self.measures = np.array([[np.log1p(len(b.text)) / 5, b.link_share, b.text[-1] in ".!?…\"'»”", len(b.path) / 10] for b in blocks], np.float64).reshape(-1, MEASURES)


def _mean(table: np.ndarray, rows: np.ndarray, owner: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    size = np.maximum(np.bincount(owner, minlength=count), 1)[:, None]
    return np.stack([np.bincount(owner, column[rows], minlength=count) for column in table.T], 1) / size, size


class BlockLabeller:
    """Embeddings, two LSTMs and an output layer."""

    def __init__(self, seed: int = 5):
        dice = np.random.default_rng(seed)
        width = PATH_SIZE + WORD_SIZE + MEASURES
        self.path_table = dice.normal(0, 0.3, (1 << PATH_BITS, PATH_SIZE))
        self.word_table = np.zeros((1 << WORD_BITS, WORD_SIZE))
        self.cells = [np.concatenate([dice.normal(0, 0.3, (width + HIDDEN, 4 * HIDDEN)), np.repeat([[0.0, 1, 0, 0]], HIDDEN, 0).T.reshape(1, -1)]) for _ in range(2)]
        self.output = dice.normal(0, 0.3, 2 * HIDDEN)
        self.bias = np.zeros(1)

    def parameters(self) -> list[np.ndarray]:
        return [self.path_table, self.word_table, *self.cells, self.output, self.bias]

    def _grid(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For step and page, the block read forwards and backwards; steps past a page's end read the row after the last."""
        firsts, total = np.cumsum(sizes) - sizes, int(sizes.sum())
        step = np.arange(max(int(sizes.max(initial=0)), 1))[:, None]
        return np.where(step < sizes, firsts + step, total), np.where(step < sizes, firsts + sizes - 1 - step, total)

    def run(self, inputs: _Inputs) -> tuple[np.ndarray, tuple]:
        """Raw score of every block, and what training needs to go back."""
        count = len(inputs.measures)
        paths, path_size = _mean(self.path_table, inputs.paths, inputs.path_owner, count)
        texts, text_size = _mean(self.word_table, inputs.words, inputs.word_owner, count)
        rows = np.concatenate([np.concatenate([paths, texts, inputs.measures], 1), np.zeros((1, PATH_SIZE + WORD_SIZE + MEASURES))])
        states = np.zeros((count + 1, 2 * HIDDEN))
        memory = []
        for k, (cell, order) in enumerate(zip(self.cells, self._grid(inputs.sizes), strict=True)):
            hidden = carry = np.zeros((order.shape[1], HIDDEN))
            ready = rows @ cell[: -HIDDEN - 1] + cell[-1]
            trace = []
            for at in order:
                gates = ready[at] + hidden @ cell[-HIDDEN - 1 : -1]
                keep, forget, show = (sigmoid(gates[:, j * HIDDEN : (j + 1) * HIDDEN]) for j in range(3))
                new = np.tanh(gates[:, 3 * HIDDEN :])
                before, old = hidden, carry
                carry = forget * carry + keep * new
                hidden = show * np.tanh(carry)
                states[at, k * HIDDEN : (k + 1) * HIDDEN] = hidden
                trace.append((at, keep, forget, show, new, old, carry, before))
            memory.append(trace)
        return states[:-1] @ self.output + self.bias[0], (rows, states, memory, path_size, text_size)

    def gradients(self, inputs: _Inputs, change: np.ndarray, kept: tuple) -> list[np.ndarray]:
        """Gradients of all parameters for the given gradient of the scores."""
        rows, states, memory, path_size, text_size = kept
        to_rows, cells = np.zeros_like(rows), []
        to_states = np.concatenate([change[:, None] * self.output, np.zeros((1, 2 * HIDDEN))])
        for k, (cell, trace) in enumerate(zip(self.cells, memory, strict=True)):
            to_cell = np.zeros_like(cell)
            to_hidden = to_carry = np.zeros((len(inputs.sizes), HIDDEN))
            for at, keep, forget, show, new, old, carry, before in reversed(trace):
                real = (at < len(rows) - 1)[:, None]
                to_hidden = (to_hidden + to_states[at, k * HIDDEN : (k + 1) * HIDDEN]) * real
                bent = np.tanh(carry)
                to_carry = (to_carry + to_hidden * show * (1 - bent**2)) * real
                gates = np.concatenate([to_carry * new * keep * (1 - keep), to_carry * old * forget * (1 - forget), to_hidden * bent * show * (1 - show), to_carry * keep * (1 - new**2)], 1)
                to_cell[: -HIDDEN - 1] += rows[at].T @ gates
                to_cell[-HIDDEN - 1 : -1] += before.T @ gates
                to_cell[-1] += gates.sum(0)
                to_rows[at] += gates @ cell[: -HIDDEN - 1].T
                to_hidden, to_carry = gates @ cell[-HIDDEN - 1 : -1].T, to_carry * forget
            cells.append(to_cell)
        to_paths, to_words = np.zeros_like(self.path_table), np.zeros_like(self.word_table)
        np.add.at(to_paths, inputs.paths, (to_rows[:-1, :PATH_SIZE] / path_size)[inputs.path_owner])
        np.add.at(to_words, inputs.words, (to_rows[:-1, PATH_SIZE : PATH_SIZE + WORD_SIZE] / text_size)[inputs.word_owner])
        return [to_paths, to_words, *cells, states[:-1].T @ change, change.sum(keepdims=True)]

    def label(self, pages: list[list[Block]]) -> list[np.ndarray]:
        """For each page, which of its blocks are article text."""
        out = [np.zeros(0, bool)] * len(pages)
        order = sorted(range(len(pages)), key=lambda k: len(pages[k]))
        for first in range(0, len(order), _PAGES_AT_ONCE):
            own = order[first : first + _PAGES_AT_ONCE]
            scores, _ = self.run(_Inputs([pages[k] for k in own]))
            for k, part in zip(own, np.split(scores, np.cumsum([len(pages[k]) for k in own])[:-1]), strict=True):
                out[k] = part > 0
        return out


def train_labeller(pages: int = TRAINING_PAGES) -> BlockLabeller:
    """Train on composed pages; the same call always gives the same model."""
    dice = random.Random(3)
    examples = []
    for _ in range(pages):
        page, text = composed_page(dice)
        blocks, wanted, labels = page_blocks(page), text.split("\n"), []
        for block in blocks:
            main = bool(wanted) and block.text == wanted[0] and "head" not in block.path
            labels.append(main)
            if main:
                wanted.pop(0)
        examples.append((blocks, np.array(labels, np.float64)))
    model = BlockLabeller()
    seen = sum((np.bincount(np.unique(_Inputs([b]).words), minlength=1 << WORD_BITS) for b, _ in examples), np.zeros(1 << WORD_BITS))
    telling = (seen >= _TELLING_PAGES)[:, None]
    adam = Adam(model.parameters(), 0.01)
    for _ in range(_EPOCHS):
        dice.shuffle(examples)
        by_size = sorted(examples, key=lambda e: len(e[0]))
        batches = [by_size[k : k + _BATCH] for k in range(0, len(by_size), _BATCH)]
        dice.shuffle(batches)
        for batch in batches:
            inputs, labels = _Inputs([b for b, _ in batch]), np.concatenate([y for _, y in batch])
            scores, kept = model.run(inputs)
            gradients = model.gradients(inputs, (sigmoid(scores) - labels) / len(labels), kept)
            gradients[1] *= telling
            adam.update(gradients)
    return model
