"""Slicing of text batches, so that work arrays stay small for any text length."""

from __future__ import annotations

from collections.abc import Iterable, Iterator


def slices(texts: Iterable[str | None], size: int = 1 << 18, overlap: int = 0) -> Iterator[tuple[list[int], list[str]]]:
    """Deal texts into groups of about ``size`` characters.

    Yields (rows, pieces): each piece belongs to the text at that row. A text
    longer than ``size`` is cut into pieces that share ``overlap``
    characters; NULL counts as empty, and empty texts yield no piece.
    """
    rows, pieces, held = [], [], 0
    for row, text in enumerate(texts):
        for at in range(0, len(text or ""), size):
            piece = text[at : at + size + overlap]
            rows.append(row)
            pieces.append(piece)
            held += len(piece)
            if held >= size:
                yield rows, pieces
                rows, pieces, held = [], [], 0
    if rows:
        yield rows, pieces
