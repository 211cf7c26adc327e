"""Check that JOBS.md is in sync with the jobs defined in the library."""

import pkgutil
import re
from pathlib import Path

from weirlake.plans.index import discover_jobs


def test_documented_jobs_match_discovered_jobs():
    text = (Path(__file__).parents[1] / "JOBS.md").read_text(encoding="utf-8")
    entries = re.findall(r"^\| .+ \| `([\w.]+)` \|(.*)\|$", text, re.MULTILINE)
    assert all(
        callable(pkgutil.resolve_name(f"weirlake.plans.{function_path}"))
        for function_path, _ in entries
    )
    documented_jobs = {
        name for _, names in entries for name in re.findall(r"\w+", names)
    }
    pipeline_jobs = {
        name
        for name, job in discover_jobs().items()
        if not job.__module__.endswith(("stages", "records"))
    }
    assert pipeline_jobs <= documented_jobs <= discover_jobs().keys()
