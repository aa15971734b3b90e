"""Reconcile published and recomputed membership, and identify possible causes of discrepancies."""
