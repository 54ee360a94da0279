"""Document fingerprints for finding the paragraphs that differ between two versions.

A fingerprint is an invertible Bloom lookup table (IBLT) of paragraph digests (Eppstein et al., "What's the
Difference?", 2011). Subtracting two tables cancels all shared paragraphs, regardless of text length, and the remainder
is decoded by peeling. If the difference exceeds the table's capacity, both sketches are rebuilt at four times the size.

Changing one word changes a paragraph's digest, so a second IBLT stores clause digests. This distinguishes a text with
small edits in every paragraph from an unrelated one.
"""

import base64
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col
from xxhash import xxh3_64_intdigest

from tillhouse.llm.corpus import text_or_empty
from tillhouse.llm.occurrences import run_starts, splitmix64
from tillhouse.llm.steps import ARROW_BATCH_ROWS, map_rows

# Each digest hashes to one cell per subtable.
NUM_SUBTABLES = 3
DEFAULT_CELLS = 24
GROWTH_FACTOR = 4
# Cell layout: digest count, XOR of the digests, and XOR of their checksums.
CELL_DTYPE = np.dtype([("count", "<i4"), ("digest", "<u8"), ("checksum", "<u4")])

CLAUSE_DELIMITERS = b".,;:!?"
CLAUSES_TO_LINES = bytes.maketrans(CLAUSE_DELIMITERS, b"\n" * len(CLAUSE_DELIMITERS))

COMPARISON_SCHEMA = "struct<fingerprint: string, likeness: double, removed: array<string>, added: array<string>, cells: long>"

DigestSets = Sequence[np.ndarray]


class SetDifference(NamedTuple):
    """The digests removed and added between two versions, and the number of ``shared`` digests.

    ``cells`` is the size of the table they were decoded from.
    """

    removed: np.ndarray
    added: np.ndarray
    shared: int
    cells: int


def paragraph_digests(text: bytes) -> np.ndarray:
    """Hash a text's distinct paragraphs, defined as its non-blank lines with surrounding whitespace stripped."""
    paragraphs = filter(None, map(bytes.strip, text.split(b"\n")))
    return np.fromiter(set(map(xxh3_64_intdigest, paragraphs)), np.uint64)


def clause_digests(text: bytes) -> np.ndarray:
    """Split a text's paragraphs on ``CLAUSE_DELIMITERS`` and hash the distinct clauses."""
    return paragraph_digests(text.translate(CLAUSES_TO_LINES))


# A fingerprint has one table per digest function.
DIGEST_FUNCTIONS = paragraph_digests, clause_digests


def _checksums(digests: np.ndarray) -> np.ndarray:
    return splitmix64(digests).astype(np.uint32)


@dataclass
class Sketches:
    """A batch of IBLTs of size ``cells``, stored contiguously for vectorized insertion and peeling."""

    cells: int
    counts: np.ndarray
    digests: np.ndarray
    checksums: np.ndarray

    @classmethod
    def of(cls, digest_sets: DigestSets, cells: int = DEFAULT_CELLS) -> "Sketches":
        """Build one table per set of digests."""
        sketches = cls(
            cells,
            *(
                np.zeros(len(digest_sets) * cells, CELL_DTYPE[name])
                for name in CELL_DTYPE.names
            ),
        )
        table_ids = np.arange(len(digest_sets)).repeat(list(map(len, digest_sets)))
        digests = np.concatenate(digest_sets)
        sketches._add(
            sketches._places(table_ids, digests),
            digests,
            np.ones(len(digests), np.int32),
        )
        return sketches

    @classmethod
    def parse(cls, fingerprint: str) -> "Sketches":
        """Deserialize a fingerprint into its paragraph and clause tables."""
        cells = np.frombuffer(base64.b64decode(fingerprint), CELL_DTYPE)
        return cls(
            len(cells) // len(DIGEST_FUNCTIONS),
            *(cells[name] for name in CELL_DTYPE.names),
        )

    def fingerprints(self) -> list[str]:
        """Serialize each document's paragraph and clause tables as one base64 string."""
        cells = np.rec.fromarrays(
            [self.counts, self.digests, self.checksums], CELL_DTYPE
        ).view(np.ndarray)
        return [
            base64.b64encode(tables.tobytes()).decode()
            for tables in cells.reshape(-1, len(DIGEST_FUNCTIONS) * self.cells)
        ]

    def differences(self, new: "Sketches") -> list[SetDifference | None]:
        """Return each table's difference from its counterpart in ``new``, or None where decoding fails."""
        subtracted = (
            self.counts - new.counts,
            self.digests ^ new.digests,
            self.checksums ^ new.checksums,
        )
        residual = Sketches(self.cells, *subtracted)
        signs, peeled = (column.reshape(-1, self.cells) for column in residual._peel())
        failed_mask = (
            (
                (residual.counts != 0)
                | (residual.digests != 0)
                | (residual.checksums != 0)
            )
            .reshape(-1, self.cells)
            .any(axis=1)
        )
        shared_counts = self.counts.reshape(-1, self.cells).sum(
            axis=1
        ) // NUM_SUBTABLES - (signs > 0).sum(axis=1)
        return [
            (
                None
                if failed
                else SetDifference(
                    digests[table_signs > 0],
                    digests[table_signs < 0],
                    n_shared,
                    self.cells,
                )
            )
            for failed, digests, table_signs, n_shared in zip(
                failed_mask, peeled, signs, shared_counts.tolist()
            )
        ]

    def _places(self, table_ids: np.ndarray, digests: np.ndarray) -> np.ndarray:
        """Return the cell indices that the digests hash to, with one row per subtable."""
        subtable_size = self.cells // NUM_SUBTABLES
        subtable_ids = np.arange(NUM_SUBTABLES, dtype=np.uint64)[:, None]
        return table_ids * self.cells + (
            subtable_ids * subtable_size
            + splitmix64(digests + 1 + subtable_ids) % subtable_size
        ).astype(np.intp)

    def _add(
        self, cell_indices: np.ndarray, digests: np.ndarray, signs: np.ndarray
    ) -> None:
        checksums = _checksums(digests)
        for indices in cell_indices:
            np.add.at(self.counts, indices, signs)
            np.bitwise_xor.at(self.digests, indices, digests)
            np.bitwise_xor.at(self.checksums, indices, checksums)

    def _hold_one(self, indices: np.ndarray) -> np.ndarray:
        return (abs(self.counts[indices]) == 1) & (
            _checksums(self.digests[indices]) == self.checksums[indices]
        )

    def _peel(self) -> tuple[np.ndarray, np.ndarray]:
        """Peel pure (single-digest) cells until none remain, and return the sign and digest recovered per cell."""
        signs = np.zeros_like(self.counts)
        peeled = np.zeros_like(self.digests)
        pending = np.flatnonzero(self.counts)
        while len(pending):
            pure_cells = np.sort(
                pending[self._hold_one(pending) & (signs[pending] == 0)]
            )
            pure_cells = pure_cells[run_starts(pure_cells)]
            cell_indices = self._places(
                pure_cells // self.cells, self.digests[pure_cells]
            )
            # If a digest has several pure cells, peel it only from the first.
            is_first = (
                cell_indices[
                    self._hold_one(cell_indices).argmax(axis=0),
                    np.arange(len(pure_cells)),
                ]
                == pure_cells
            )
            pure_cells = pure_cells[is_first]
            cell_indices = cell_indices[:, is_first]
            signs[pure_cells], peeled[pure_cells] = (
                self.counts[pure_cells],
                self.digests[pure_cells],
            )
            self._add(cell_indices, peeled[pure_cells], -signs[pure_cells])
            pending = cell_indices.ravel()
        return signs, peeled


def retry_with_larger_sketches(
    old: DigestSets,
    new: DigestSets,
    differences: Sequence[SetDifference | None],
    cells: int = DEFAULT_CELLS,
) -> list[SetDifference]:
    """Retry the pairs that failed to decode at size ``cells``, growing the sketches until all succeed."""
    differences = list(differences)
    while failed_indices := [
        i for i, difference in enumerate(differences) if difference is None
    ]:
        cells *= GROWTH_FACTOR
        old_sketches, new_sketches = (
            Sketches.of([sets[i] for i in failed_indices], cells) for sets in (old, new)
        )
        for i, difference in zip(
            failed_indices, old_sketches.differences(new_sketches)
        ):
            differences[i] = difference
    return differences


def _build_comparison(
    fingerprint: str, paragraphs: SetDifference, clauses: SetDifference
) -> tuple:
    n_shared = paragraphs.shared + clauses.shared
    n_changed = sum(
        len(diff.removed) + len(diff.added) for diff in (paragraphs, clauses)
    )
    similarity = n_shared / (n_shared + n_changed) if n_changed else 1.0
    removed, added = (
        [f"{digest:016x}" for digest in sorted(digests.tolist())]
        for digests in paragraphs[:2]
    )
    return fingerprint, similarity, removed, added, paragraphs.cells


def _compare_rows(rows: list[tuple], cells: int) -> Iterator[tuple]:
    """Replace each row's trailing text array with the first text's fingerprint and its comparisons to the rest."""
    *columns, texts_by_row = zip(*rows)
    old, *versions = (
        [digest_fn(text) for text in column for digest_fn in DIGEST_FUNCTIONS]
        for column in zip(*texts_by_row)
    )
    old_sketches = Sketches.of(old, cells)
    columns.append(old_sketches.fingerprints())
    for new in versions:
        new_sketches = Sketches.of(new, cells)
        differences = retry_with_larger_sketches(
            old, new, old_sketches.differences(new_sketches), cells
        )
        by_level = (
            differences[level :: len(DIGEST_FUNCTIONS)]
            for level in range(len(DIGEST_FUNCTIONS))
        )
        columns.append(map(_build_comparison, new_sketches.fingerprints(), *by_level))
    return zip(*columns)


def compare_versions(
    docs: DataFrame,
    *version_cols: str,
    carry: Iterable[str] = (),
    cells: int = DEFAULT_CELLS,
) -> DataFrame:
    """Fingerprint each row's full ``text`` and compare it with each text column in ``version_cols``.

    Returns ``doc_id``, the pass-through columns in ``carry``, ``fingerprint``, and a struct named after each version
    column. The struct holds that version's ``fingerprint``, the ``removed`` and ``added`` paragraph digests, the table
    size they were decoded at (``cells``), and the Jaccard similarity over paragraphs and clauses (``likeness``).

    Identical texts have identical fingerprints, and fingerprint size is independent of text length. Null is treated as
    empty text, and two texts without paragraphs have a similarity of 1. Every row produces a result, including
    duplicates and rows with a null id. Empty input returns no rows, and other columns are ignored.
    """
    if cells < NUM_SUBTABLES or cells % NUM_SUBTABLES:
        raise ValueError(f"the cells must divide into {NUM_SUBTABLES} parts")
    all_texts = array(*map(text_or_empty, ["text", *version_cols])).cast(
        "array<binary>"
    )
    input_df = docs.select(col("doc_id").cast("long"), *carry, all_texts)
    passthrough_fields = [f"`{name}` {dtype}" for name, dtype in input_df.dtypes[:-1]]
    output_fields = [
        *passthrough_fields,
        "fingerprint string",
        *(f"`{name}` {COMPARISON_SCHEMA}" for name in version_cols),
    ]

    def compare_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        while batch := list(islice(rows, ARROW_BATCH_ROWS)):
            yield from _compare_rows(batch, cells)

    return map_rows(input_df, compare_partition, ", ".join(output_fields))
