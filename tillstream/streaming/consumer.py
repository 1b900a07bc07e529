"""Consumer job that builds a report for each micro-batch read from the topic."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.money import MONEY_TYPE
from tillstream.operators.events import decode_purchases
from tillstream.operators.report import (
    REPORT_LINE_SCHEMA,
    build_live_report,
    render_report,
)
from tillstream.sources.files import Folder
from tillstream.sources.outputs import HistoryTable
from tillstream.streaming.job import PerBatchJob, cached
from tillstream.streaming.ledger import Ledger


@dataclass
class ReportJob(PerBatchJob):
    """Report each micro-batch's totals by date, first events, top categories and running total.

    Reports are stored by batch id and rendered as text to ``console``, if set. A batch replayed
    after a failure is stored only once but printed again.
    """

    zone: str = "UTC"
    console: Callable[[str], None] | None = print

    @property
    def ledger(self) -> Ledger:
        return Ledger(self.output / "ledger")

    @classmethod
    def open_table(cls, output: Folder) -> HistoryTable:
        return HistoryTable(output / "reports", REPORT_LINE_SCHEMA)

    def transform(self, records: DataFrame) -> DataFrame:
        purchases = decode_purchases(
            records, "customer_id", "product_category", zone=self.zone
        )
        return purchases.drop("key", "value", "timestamp", "total_amount")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            batch_df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        ) as purchases:
            entry = self.ledger.enter(batch_id, purchases)
            if entry is None:
                return
            running_total = F.struct(*map(F.lit, entry.first().running_total)).cast(
                MONEY_TYPE
            )
            self.table.write(
                batch_id, build_live_report(purchases, running_total, zone=self.zone)
            )
        if self.console:
            self.console(render_report(self.table.read([batch_id]), batch_id))
