"""Boundary tests for each exact report, using small synthetic inputs and hand-computed results."""
