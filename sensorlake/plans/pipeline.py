"""The consent pipeline as one lazy composition.

``ConsentPipeline`` holds the three landing tables and exposes every derived
table as a property.  Nothing runs until an action or a write, but for the two
training tables of unlimited size, which first look for hot instants.  Catalyst
sees the whole chain, prunes columns into the scans and reuses identical
exchanges when several derived tables appear in one plan.

    customer_trusted         = customers with a research-consent instant
    accelerometer_trusted    = phone readings x consenting records, on user = email
    customer_curated         = consenting records with a landing reading (semi join)
    step_trainer_trusted     = device readings x curated records, on serialNumber
    machine_learning_curated = device x phone readings on equal instant
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from sensorlake.operators import align, consent
from sensorlake.sources.tables import Landing


@dataclass
class ConsentPipeline:
    customer_landing: DataFrame
    accelerometer_landing: DataFrame
    step_trainer_landing: DataFrame

    @classmethod
    def from_landing(cls, landing: Landing) -> ConsentPipeline:
        return cls(landing.customer, landing.accelerometer, landing.step_trainer)

    @cached_property
    def customer_trusted(self) -> DataFrame:
        return consent.customer_trusted(self.customer_landing)

    @cached_property
    def customer_unconsented(self) -> DataFrame:
        return consent.customer_unconsented(self.customer_landing)

    @cached_property
    def accelerometer_trusted(self) -> DataFrame:
        return consent.accelerometer_trusted(self.accelerometer_landing, self.customer_trusted)

    @cached_property
    def customer_curated(self) -> DataFrame:
        return consent.customer_curated(self.customer_trusted, self.accelerometer_landing)

    @cached_property
    def step_trainer_trusted(self) -> DataFrame:
        return consent.step_trainer_trusted(self.step_trainer_landing, self.customer_curated)

    @cached_property
    def machine_learning_curated(self) -> DataFrame:
        return align.balanced_training_pairs(self.step_trainer_trusted, self.accelerometer_trusted)

    # Stricter variants: each reading once, consent-dated, or owner-matched.

    @cached_property
    def accelerometer_trusted_semi(self) -> DataFrame:
        return consent.accelerometer_trusted_semi(self.accelerometer_landing, self.customer_trusted)

    @cached_property
    def accelerometer_trusted_since_consent(self) -> DataFrame:
        return consent.accelerometer_trusted_since_consent(self.accelerometer_landing, self.customer_trusted)

    @cached_property
    def step_trainer_trusted_semi(self) -> DataFrame:
        return consent.step_trainer_trusted_semi(self.step_trainer_landing, self.customer_curated)

    @cached_property
    def training_semi(self) -> DataFrame:
        return align.balanced_training_pairs(self.step_trainer_trusted_semi, self.accelerometer_trusted_semi)

    @cached_property
    def training_owner_matched(self) -> DataFrame:
        # every owner is a consenting user of a curated device, so the landing feeds need no gate of their own
        return align.owner_matched_pairs(
            self.step_trainer_landing,
            self.accelerometer_landing,
            consent.owner_pairs(self.customer_curated),
        )

    def feeds(self) -> dict[str, DataFrame]:
        """The landing, trusted and curated tables by name, without the training table."""
        return {
            "customer_landing": self.customer_landing,
            "accelerometer_landing": self.accelerometer_landing,
            "step_trainer_landing": self.step_trainer_landing,
            "customer_trusted": self.customer_trusted,
            "accelerometer_trusted": self.accelerometer_trusted,
            "customer_curated": self.customer_curated,
            "step_trainer_trusted": self.step_trainer_trusted,
        }

    def tables(self) -> dict[str, DataFrame]:
        """All eight tables by name."""
        return self.feeds() | {"machine_learning_curated": self.machine_learning_curated}

    def feed_variants(self) -> dict[str, DataFrame]:
        """Default consent joins of the feeds next to their stricter variants."""
        return {
            "accelerometer_trusted": self.accelerometer_trusted,
            "accelerometer_trusted_semi": self.accelerometer_trusted_semi,
            "accelerometer_trusted_since_consent": self.accelerometer_trusted_since_consent,
            "step_trainer_trusted": self.step_trainer_trusted,
            "step_trainer_trusted_semi": self.step_trainer_trusted_semi,
        }
