"""Extract the main text of web pages: the article, without what surrounds it.

A page is cut into blocks of text. A bidirectional LSTM, trained on invented pages, reads
their tag paths, words and lengths in sequence and labels each block as main text or not.
The labelled blocks are joined in page order by empty lines.

Defined results: null and empty pages, and those without main text, give an empty text;
repeated rows give equal texts; broken markup is read as browsers would.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breadthlab.llm.block_labeller import Batch, BlockLabeller, block_input
from breadthlab.llm.example_pages import PageMaker
from breadthlab.llm.frames import per_batch
from breadthlab.llm.html_blocks import blocks_of
from breadthlab.sources.tables import read_table

EXAMPLE_PAGES = 1500
BATCH_BLOCKS = 10_000


@cache
def labeller() -> BlockLabeller:
    """The network, trained on invented pages."""
    maker, pages, labels = PageMaker(seed=11), [], []
    for _ in range(EXAMPLE_PAGES):
        blocks = blocks_of(maker.page())
        labels.append([not block.text.startswith("\x01") for block in blocks])
        for block in blocks:
            block.text = block.text.replace("\x01", "")
        pages.append([block_input(block) for block in blocks])
    return BlockLabeller().fit(pages, labels)


def main_texts(pages: list[str | None], model: BlockLabeller) -> list[str]:
    """The main text of each page; pages of like length are labelled together."""
    texts = [""] * len(pages)

    def label(group: list[tuple[int, list]]) -> None:
        scores = model.scores(Batch.of([[block_input(block) for block in blocks] for _, blocks in group]))
        ends = np.cumsum([len(blocks) for _, blocks in group])
        for (row, blocks), part in zip(group, np.split(scores > 0.5, ends[:-1]), strict=True):
            texts[row] = "\n\n".join(block.text for block, main in zip(blocks, part, strict=True) if main)

    group: list[tuple[int, list]] = []
    for row in sorted(range(len(pages)), key=lambda row: len(pages[row] or "")):
        if blocks := blocks_of(pages[row] or ""):
            if group and (len(group) + 1) * max(len(blocks), max(len(b) for _, b in group)) > BATCH_BLOCKS:
                label(group)
                group = []
            group.append((row, blocks))
    if group:
        label(group)
    return texts


def main_text(html: Column) -> Column:
    """The main text of a column of web pages."""
    model = labeller()

    def start() -> Callable[[pa.Array], pa.Array]:
        return lambda batch: pa.array(main_texts(batch.to_pylist(), model), pa.string())

    return per_batch(start, "string", html)


def page_main_text(spark, folder: str) -> DataFrame:
    """Per page: its main text and how many characters that has."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("bigint"))
