"""Business rules: defaults, JSON documents and derived lists."""

from __future__ import annotations

import json

from claimlens.rules import DEFAULT_RULES, BusinessRules


def test_defaults():
    assert DEFAULT_RULES.allowed_statuses == ("APPROVED", "REJECTED", "PENDING")
    assert DEFAULT_RULES.allowed_claim_types == ("HEALTH", "LIFE", "AUTO", "HOME")
    assert DEFAULT_RULES.portfolio("property_casualty") == ("AUTO", "HOME")
    assert DEFAULT_RULES.unknown_customer_tier == "UNKNOWN"


def test_json_document_overrides_and_keeps_defaults(tmp_path):
    doc = {
        "portfolios": {"health_life": ["HEALTH"], "property_casualty": ["AUTO", "HOME", "TRAVEL"]},
        "claim_status": {"approved": "PAID", "rejected": "REJECTED", "pending": "OPEN"},
    }
    path = tmp_path / "rules.json"
    path.write_text(json.dumps(doc))
    rules = BusinessRules.from_json(path)
    assert rules.approved == "PAID" and rules.pending == "OPEN"
    assert rules.allowed_claim_types == ("HEALTH", "AUTO", "HOME", "TRAVEL")
    # A document without tiers keeps the default ones.
    assert rules.customer_tiers == BusinessRules().customer_tiers
    assert rules.unknown_customer_tier == "UNKNOWN"
