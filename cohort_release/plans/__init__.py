"""Multi-step workflows that persist their results and can be interrupted and rerun."""
