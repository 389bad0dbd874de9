"""Every module imports without a running Spark session (no Columns built at import time)."""

from __future__ import annotations

import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_modules_import_without_a_session():
    modules = []
    for base, _, files in os.walk(os.path.join(ROOT, "trendline")):
        for f in files:
            if f.endswith(".py"):
                rel = os.path.relpath(os.path.join(base, f), ROOT)[:-3].replace(os.sep, ".")
                modules.append(rel.removesuffix(".__init__"))
    code = "import importlib\n" + "".join(f"importlib.import_module({m!r})\n" for m in sorted(modules))
    done = subprocess.run([sys.executable, "-c", code], cwd=ROOT, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
