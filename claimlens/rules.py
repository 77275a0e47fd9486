"""Business rules shared by the checks and the marts.

One immutable object feeds both, so a renamed status or a new portfolio
reaches the quality reports and the aggregates alike. Values become plan
literals, which lets Catalyst fold them into the filters.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from pathlib import Path


@dataclass(frozen=True)
class BusinessRules:
    # Portfolio name -> product codes it covers, in report order.
    portfolios: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "health_life": ("HEALTH", "LIFE"),
            "property_casualty": ("AUTO", "HOME"),
        }
    )
    # Logical status -> the exact status text in the data.
    claim_status: dict[str, str] = field(
        default_factory=lambda: {
            "approved": "APPROVED",
            "rejected": "REJECTED",
            "pending": "PENDING",
        }
    )
    customer_tiers: tuple[str, ...] = ("BRONZE", "SILVER", "GOLD", "PLATINUM")
    unknown_customer_tier: str = "UNKNOWN"

    @property
    def approved(self) -> str:
        return self.claim_status["approved"]

    @property
    def rejected(self) -> str:
        return self.claim_status["rejected"]

    @property
    def pending(self) -> str:
        return self.claim_status["pending"]

    @property
    def allowed_statuses(self) -> tuple[str, ...]:
        return tuple(self.claim_status.values())

    @property
    def allowed_claim_types(self) -> tuple[str, ...]:
        """Union of all portfolio product codes, in first-seen order."""
        seen: dict[str, None] = {}
        for codes in self.portfolios.values():
            for code in codes:
                seen.setdefault(code, None)
        return tuple(seen)

    def portfolio(self, name: str) -> tuple[str, ...]:
        return self.portfolios[name]

    @classmethod
    def from_dict(cls, doc: dict) -> "BusinessRules":
        """Build rules from a JSON-style document; missing keys keep defaults."""
        base = cls()
        portfolios = doc.get("portfolios")
        statuses = doc.get("claim_status")
        tiers = doc.get("customer_tiers")
        return cls(
            portfolios={k: tuple(v) for k, v in portfolios.items()}
            if portfolios is not None
            else base.portfolios,
            claim_status=dict(statuses) if statuses is not None else base.claim_status,
            customer_tiers=tuple(tiers) if tiers is not None else base.customer_tiers,
            unknown_customer_tier=doc.get("unknown_customer_tier", base.unknown_customer_tier),
        )

    @classmethod
    def from_json(cls, path: str | Path) -> "BusinessRules":
        return cls.from_dict(json.loads(Path(path).read_text()))


DEFAULT_RULES = BusinessRules()
