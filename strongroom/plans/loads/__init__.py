"""Vault loads: full, incremental, dated, scheduled and backfill."""
