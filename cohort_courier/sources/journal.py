"""Tracks completed tables so that an interrupted export can resume without rewriting them."""

from __future__ import annotations

import hashlib
import json
import threading

from cohort_courier.sources.delivery import Delivery
from cohort_courier.sources.workspace import shared_folder


def _fingerprint(*values: object) -> str:
    return hashlib.sha256(repr(values).encode()).hexdigest()


class Journal:
    """Records the completed files and subset tables of an in-progress delivery, outside the delivery folder.

    An entry is valid only while the table's input signature, which identifies its settings and sources, and
    its files are unchanged. Closing the journal clears all entries, so the next export starts from scratch.
    """

    def __init__(self, delivery: Delivery) -> None:
        self._delivery = delivery
        self._path = f"{shared_folder(delivery.spark)}/journals/{_fingerprint(delivery.folder)}.json"
        self._receipts = json.loads(delivery.storage.read_text(self._path) or "{}")
        self._lock = threading.Lock()

    def counts(self, path: str, input_signature: str) -> list[int] | None:
        """Return the counts recorded for the table at this path, or None if its entry is missing or stale."""
        entry = self._receipts.get(path)
        return (
            entry["counts"]
            if entry and entry["seal"] == self._seal(path, input_signature)
            else None
        )

    def record(self, path: str, input_signature: str, counts: list[int]) -> None:
        entry = {"seal": self._seal(path, input_signature), "counts": counts}
        with self._lock:
            self._save(self._receipts | {path: entry})

    def close(self) -> None:
        if self._receipts:
            self._save({})

    def _seal(self, path: str, input_signature: str) -> str:
        return _fingerprint(input_signature, self._delivery.storage.summary(path))

    def _save(self, entries: dict) -> None:
        self._delivery.storage.write_text(self._path, json.dumps(entries))
        self._receipts = entries
