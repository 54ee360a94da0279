"""Write-ahead journal for arrival-based loads, tracking which files each load claimed and whether it completed.

A load writes its claim before modifying any table. An interrupted load resumes with exactly the same files, regardless
of what has landed since, so each step can tell from the run time alone whether it has already been applied.
"""

import json
from dataclasses import asdict, dataclass
from datetime import datetime

from tillhouse.sources.folders import Folder
from tillhouse.sources.ledger import Mark
from tillhouse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class LoadClaim:
    """Inputs of a load of a given ``kind``: landing table offsets (``marks``) and snapshot versions (``editions``)."""

    number: int
    run_time: datetime
    kind: str
    marks: dict[str, Mark]
    editions: dict[str, int | None]
    reclass: bool


class LoadJournal:
    def __init__(self, warehouse: Warehouse):
        self._folder = Folder(warehouse.spark, f"{warehouse.folder}/arrivals")

    def claim(self, load_number: int) -> LoadClaim | None:
        """Read the claim for a load. Load numbers start at 1."""
        if load_number < 1:
            return None
        payload = json.loads(self._folder.read_text(f"{load_number:010d}.json"))
        return LoadClaim(
            **payload | {"run_time": datetime.fromisoformat(payload["run_time"])}
        )

    def last(self) -> LoadClaim | None:
        return self.claim(len(self._folder.glob("*.json")))

    def begin(self, claim: LoadClaim) -> None:
        self._folder.create_text(
            f"{claim.number:010d}.json",
            json.dumps(asdict(claim), default=datetime.isoformat),
        )

    def end(self, claim: LoadClaim) -> None:
        self._folder.create_text(f"{claim.number:010d}.ended", "")

    def has_ended(self, claim: LoadClaim) -> bool:
        return self._folder.has(f"{claim.number:010d}.ended")
