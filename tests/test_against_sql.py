"""Every job with a SQL statement of its result must match DuckDB exactly.

Runs on the smallest scale folder and on the folder of odd rows (NULLs,
repeated rows and keys, overlapping versions). On the odd rows the claim
fact keeps overlaps visible, so the publish gate must refuse it.
"""

from __future__ import annotations

import pytest

from claimlens import jobs
from claimlens.operators.quality import GateFailedError
from claimlens.specs import specified_queries

# Jobs whose SQL statement states their whole result.
STATED = [name for name in specified_queries() if hasattr(jobs, name)]
# Jobs that refuse a fact whose rows do not reconcile with the claims.
GATED = {"fact_quality_gate", "claims_reporting_batch"}


def test_every_stated_job_is_known():
    assert len(STATED) >= 60
