"""The corrected index and the ledger of late records that it holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingreport.config import DEFAULT, ReportConfig
from pingreport.operators.corrections import CORRECTED_COLUMNS, apply_corrections, corrected_documents
from pingreport.operators.index import DOC_COLUMNS
from pingreport.operators.late import late_per_window, parse_late_records
from pingreport.session import list_children
from pingreport.sinks.index import Transport, bulk_lines, delete_lines, send_bulk

INDEX, DELETED, LEDGER = "index", "deleted", "ledger"


class CorrectedIndex:
    """An index that takes in the late-data topic, each record once, under ``folder``.

    Each run has a folder of its own for the index after it, the ids deleted and, written last, the ledger: the positions of
    all records taken in so far. A run without a whole ledger never happened. The next one starts from the last that has one,
    so a run repeated with the same records, or after a failure, adds nothing twice.
    """

    def __init__(self, folder: str, cfg: ReportConfig = DEFAULT, transport: Transport | None = None):
        self.folder, self.cfg, self.transport = folder.rstrip("/"), cfg, transport

    def _path(self, part: str, run: int) -> str:
        return f"{self.folder}/{part}/run={run}"

    def _last_run(self, spark) -> int:
        runs = [int(name.split("=")[1]) for name in list_children(spark, f"{self.folder}/{LEDGER}") if name.startswith("run=")]
        return max((r for r in runs if "_SUCCESS" in list_children(spark, self._path(LEDGER, r))), default=0)

    def add(self, snapshot: DataFrame, records: DataFrame) -> DataFrame:
        """Correct the index by the ``records`` not taken in yet; returns it with what each document took in by this run.

        ``snapshot`` is the index before the first run, and isn't read by later ones. With a transport, corrected
        documents are sent before the ones that they replace are deleted.
        """
        spark = records.sparkSession
        last = self._last_run(spark)
        run = last + 1
        place = ["partition", "offset"]
        new, before = records, snapshot.select(*DOC_COLUMNS)
        if last:
            taken = spark.read.parquet(self._path(LEDGER, last))
            new, before = records.join(taken, place, "left_anti"), spark.read.parquet(self._path(INDEX, last)).select(*DOC_COLUMNS)
        late = late_per_window(parse_late_records(new).where("ok"), self.cfg)
        corrected, replaced = corrected_documents(before, late, self.cfg)
        apply_corrections(before, corrected, replaced).write.mode("overwrite").parquet(self._path(INDEX, run))
        index = spark.read.parquet(self._path(INDEX, run))
        gone = before.select("doc_id").join(index.select("doc_id"), "doc_id", "left_anti")
        gone.write.mode("overwrite").parquet(self._path(DELETED, run))
        if self.transport:
            send_bulk(bulk_lines(index.where("late_added > 0"), self.cfg), self.transport)
            send_bulk(delete_lines(spark.read.parquet(self._path(DELETED, run)), self.cfg), self.transport)
        ledger = new.select(*place).distinct()
        (ledger.unionByName(taken) if last else ledger).write.mode("overwrite").parquet(self._path(LEDGER, run))
        return index.select(*CORRECTED_COLUMNS)
