"""Extracts the main text of web pages with a recurrent block labeller.

A page is read as the sequence of its text blocks.  Each block has a vector of
its tag path (names, classes and ids of the elements around it), of its hashed
words and of a few measures.  A bidirectional LSTM labels every block in the
light of the whole page, and the blocks labelled as article make the text.

The labeller is trained on pages of the table itself.  Landmarks such as
``article`` or ``nav`` say what their blocks are; these blocks are then set in
many other layouts, with other landmarks or none, so that the labeller also
learns to read pages that are built differently.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.llm import textcodes
from affinity.llm.decontamination import WORD_BYTES
from affinity.llm.lstm import BiLstm

# Words in element names, classes and ids, by what they usually hold.
ARTICLE = "article main content post entry story body text".split()
FURNITURE = {
    "menu": "nav menu navbar navigation breadcrumb links tabs".split(),
    "header": "header masthead topbar branding head".split(),
    "footer": "footer copyright bottom legal".split(),
    "sidebar": "aside sidebar related widget popular".split(),
    "notice": "cookie notice banner consent alert popup".split(),
    "advert": "ad ads advert sponsor promo advertisement".split(),
    "form": "form search login newsletter subscribe signup".split(),
    "comments": "comments comment replies discussion respond".split(),
}
OTHER_THAN_ARTICLE = {word for words in FURNITURE.values() for word in words}

# Elements that begin a block of their own; all others belong to the running text.
BLOCKS = set(
    "html head title body address article aside blockquote button caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr legend li main menu nav ol option p pre search section select summary table tbody td tfoot th thead tr ul".split()
)
# Open elements that the start of another one ends, as their end tags may be left out; any other block ends a paragraph.
CELLS = {"p", "td", "th"}
ROWS = CELLS | {"tr", "caption"}
PARTS = ROWS | {"thead", "tbody", "tfoot"}
ENDS = {"li": {"p", "li"}, "dt": {"p", "dt", "dd"}, "dd": {"p", "dt", "dd"}, "td": CELLS, "th": CELLS, "tr": ROWS}
ENDS |= {"thead": PARTS, "tbody": PARTS, "tfoot": PARTS, "option": {"option"}, "button": set()}
# A tag path has the outermost elements and of each its first names, so that its length has a bound.
PATH_ELEMENTS, ELEMENT_NAMES = 64, 64
EMPTY = set("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = "script|style|noscript|template|svg|iframe|object|math|canvas|audio|video|textarea"
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({HIDDEN})\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|</?[a-zA-Z][^<]*\Z""",
    re.S | re.I,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+")

PATH, WORDS, MEASURES = 256, 32, 6
HIDDEN_UNITS = 16
# Bounds of the training sample; longer pages and sequences are only left out of training.
TRAINING_PAGES, TRAINING_CHARS, TRAINING_BLOCKS, LAYOUTS, STEPS = 300, 50_000, 60, 4, 300
BATCH_STEPS = 50_000

Block = tuple[tuple[str, ...], str, float]


def page_blocks(page: str | None) -> list[Block]:
    """Text blocks of a page in order: tag path, text, and the share of it in links."""
    found: list[Block] = []
    # Open elements, each with the words of the whole path down to it, which its blocks share.
    path: list[tuple[str, tuple[str, ...]]] = []
    open_names: Counter[str] = Counter()
    pieces: list[str] = []
    linked, in_link, last = 0, 0, 0
    page = page or ""

    def close_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            found.append((path[-1][1] if path else (), text, min(1.0, linked / len(text))))
        pieces.clear()
        linked = 0

    def leave() -> str:
        name = path.pop()[0]
        open_names[name] -= 1
        return name

    for match in MARKUP.finditer(page):
        text = page[last : match.start()]
        last = match.end()
        if text:
            pieces.append(text)
            linked += len(text) if in_link else 0
        if not match[3]:
            continue
        name = match[3].lower()
        if name == "a":
            in_link = 0 if match[2] else 1
        elif name == "br":
            pieces.append(" ")
        if name not in BLOCKS:
            continue
        close_block()
        if match[2]:
            while open_names[name] and leave() != name:
                pass
        elif name not in EMPTY:
            while path and path[-1][0] in ENDS.get(name, {"p"}):
                leave()
            outer = path[-1][1] if path else ()
            path.append((name, (*outer, name, *_names(match[4])[:ELEMENT_NAMES]) if len(path) < PATH_ELEMENTS else outer))
            open_names[name] += 1
    pieces.append(page[last:])
    close_block()
    return found


@lru_cache(maxsize=10_000)
def _names(attributes: str) -> tuple[str, ...]:
    values = (a or b or c for a, b, c in NAMES.findall(attributes))
    return tuple(part.lower() for value in values for part in NAME_PARTS.findall(value))


@lru_cache(maxsize=10_000)
def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    out = np.zeros(PATH)
    for word in path:
        out[zlib.crc32(word.encode()) % PATH] = 1
    return out


def vectors(pages: list[list[Block]]) -> np.ndarray:
    """One vector for each block of all pages."""
    blocks = [block for page in pages for block in page]
    out = np.zeros((len(blocks), PATH + WORDS + MEASURES))
    if not blocks:
        return out
    out[:, :PATH] = [_path_vector(path) for path, _, _ in blocks]
    number = np.zeros(len(blocks))
    for part in textcodes.blocks(pa.array([text for _, text, _ in blocks], pa.large_string())):
        found = textcodes.words(part, WORD_BYTES)
        counts = np.bincount(found.row_of_word() * WORDS + (found.codes % np.uint64(WORDS)).astype(np.int64), minlength=len(part) * WORDS)
        rows = slice(part.first, part.first + len(part))
        number[rows] = np.diff(found.rows)
        out[rows, PATH : PATH + WORDS] = counts.reshape(-1, WORDS) / np.maximum(number[rows], 1)[:, None]
    length = np.array([len(text) for _, text, _ in blocks])
    place = np.concatenate([np.arange(len(page)) / max(1, len(page)) for page in pages])
    ends = [text[-1] in ".!?:;\"'" for _, text, _ in blocks]
    out[:, PATH + WORDS :] = np.column_stack([np.log1p(length) / 8, np.log1p(number) / 6, [link for _, _, link in blocks], place, ends, length > 200])
    return out


def _padded(rows: np.ndarray, sizes: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Sequences side by side: [step, sequence, feature] and which steps are real."""
    out = np.zeros((max(sizes), len(sizes), rows.shape[1]))
    mask = np.arange(max(sizes))[:, None] < np.array(sizes)
    out.transpose(1, 0, 2)[mask.T] = rows
    return out, mask


def known_label(path: tuple[str, ...]) -> int | None:
    """1 for article, 0 for anything else, None if no landmark tells."""
    if OTHER_THAN_ARTICLE.intersection(path):
        return 0
    return 1 if set(ARTICLE[:2]).intersection(path) else None


def likely_label(block: Block) -> int | None:
    """``known_label``, or else what links, sentences and headings suggest."""
    path, text, link = block
    known = known_label(path)
    if known is not None:
        return known
    if link > 0.5:
        return 0
    if {"h1", "h2"}.intersection(path):
        return 1
    sentence, words = text[-1] in ".!?:;\"'", text.count(" ") + 1
    return 1 if sentence and words >= 8 else None if sentence or words >= 8 else 0


def _other_layout(page: list[Block], known: list[int | None], random: np.random.Generator) -> tuple[list[Block], list[int]]:
    """The blocks of a page, whose labels are ``known``, in another layout, with their labels."""

    def landmark(words: list[str]) -> tuple[str, ...]:
        word = words[int(random.integers(len(words)))]
        return (word,) if word in BLOCKS and random.random() < 0.5 else (("div", "section", "ul")[int(random.integers(3))], word)

    def put(texts: list[Block], words: list[str], label: int) -> None:
        # Pages differ in what stands around a landmark, and some have two or none.
        around = tuple(word for word in ("html", "body", "div", "section", "main") if random.random() < (0.7, 0.1)[word == "main"])
        for _ in range(int(random.choice(3, p=[0.05, 0.65, 0.3]))):
            around += landmark(words)
        for path, text, link in texts:
            blocks.append(((*around, path[-1] if path and path[-1] in BLOCKS else "p"), text, link))
            labels.append(label)

    article = [b for b, label in zip(page, known) if label == 1]
    rest = [b for b, label in zip(page, known) if label == 0] or article[:1]
    blocks: list[Block] = []
    labels: list[int] = []
    kinds = list(FURNITURE)

    def some() -> list[Block]:
        # Notices and comments have sentences like an article's, so text alone must not decide.
        source = article if random.random() < 0.4 else rest
        return [source[int(i)] for i in random.integers(len(source), size=int(random.integers(1, 6)))]

    for kind in random.permutation(["menu", "header", "notice", "advert", "sidebar", "form"])[: int(random.integers(1, 5))]:
        put(some(), FURNITURE[kind], 0)
    put(article, ARTICLE, 1)
    if random.random() < 0.5:  # comments mostly follow the article at once
        put([article[int(i)] for i in random.integers(len(article), size=int(random.integers(1, 5)))], FURNITURE["comments"], 0)
    for kind in random.permutation(kinds[2:])[: int(random.integers(1, 4))]:
        put(some(), FURNITURE[kind], 0)
    return blocks, labels


def train(pages: DataFrame, page_id: str = "page_id", html_column: str = "html") -> BiLstm:
    """Trains the labeller on a bounded sample of pages that have landmarks.

    If no page marks its article, blocks outside the other landmarks are told apart
    by their links and sentences.  Without any article by either way the labeller
    knows nothing and takes every block for one.
    """
    short = pages.where(F.length(html_column) <= TRAINING_CHARS).select(page_id, F.col(html_column).alias("html"))
    chosen = short.select(page_id).orderBy(F.xxhash64(page_id), page_id).limit(TRAINING_PAGES)
    sample = short.join(F.broadcast(chosen), page_id, "left_semi").orderBy(page_id).limit(TRAINING_PAGES).collect()
    random, examples = np.random.default_rng(0), []
    pages_read = [page_blocks(row["html"])[:TRAINING_BLOCKS] for row in sample]
    labels_read = [[known_label(path) for path, _, _ in blocks] for blocks in pages_read]
    if not any(1 in labels for labels in labels_read):
        labels_read = [[likely_label(block) for block in blocks] for blocks in pages_read]
    for blocks, labels in zip(pages_read, labels_read):
        if 1 not in labels:
            continue
        examples.append((blocks, labels))
        for _ in range(LAYOUTS):
            layout, known = _other_layout(blocks, labels, random)
            examples.append((layout[:TRAINING_BLOCKS], known[:TRAINING_BLOCKS]))
    model = BiLstm(PATH + WORDS + MEASURES, HIDDEN_UNITS)
    batches = []
    order = random.permutation(len(examples))
    for start in range(0, len(order), 32):
        some = [examples[i] for i in order[start : start + 32]]
        sizes = [len(blocks) for blocks, _ in some]
        x, mask = _padded(vectors([blocks for blocks, _ in some]), sizes)
        label, _ = _padded(np.array([[-1 if k is None else k] for _, labels in some for k in labels], dtype=float), sizes)
        batches.append((x, mask, np.maximum(label[:, :, 0], 0), mask & (label[:, :, 0] >= 0)))
    if batches:
        model.fit(batches, epochs=-(-STEPS // len(batches)))
    else:
        model.weights["a"] = np.full(1, 10.0)
    return model


def article_texts(pages: list[str | None], model: BiLstm) -> list[str]:
    """The article blocks of each page, joined by empty lines."""
    blocks = [page_blocks(page) for page in pages]
    texts = [""] * len(pages)
    # Pages of similar length are labelled together, so that little is padded.
    order = sorted((i for i, page in enumerate(blocks) if page), key=lambda i: len(blocks[i]))
    while order:
        count = max(1, BATCH_STEPS // len(blocks[order[-1]]))
        some, order = order[-count:], order[:-count]
        sizes = [len(blocks[i]) for i in some]
        x, mask = _padded(vectors([blocks[i] for i in some]), sizes)
        article = model.predict(x, mask) >= 0.5
        for column, i in enumerate(some):
            texts[i] = "\n\n".join(text for (_, text, _), yes in zip(blocks[i], article[:, column]) if yes)
    return texts


def extract(pages: DataFrame, model: BiLstm, html_column: str = "html") -> DataFrame:
    """Replaces the html column by ``text`` and its length ``n_chars``.

    A null or empty page, or one without article, has an empty text.  Other
    columns are kept, unless they have one of these two names.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)
    others = [c for c in pages.columns if c not in (html_column, "text", "n_chars")]
    rows = pages.select(*others, F.col(html_column).cast("string").alias("text"), F.lit(0).cast("long").alias("n_chars"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                texts = article_texts(part.column("text").to_pylist(), shared.value)
                columns = {"text": pa.array(texts, pa.string()), "n_chars": pa.array([len(t) for t in texts], pa.int64())}
                yield pa.RecordBatch.from_pydict({c: columns.get(c, part.column(c)) for c in part.schema.names})

    return rows.mapInArrow(read, rows.schema)
