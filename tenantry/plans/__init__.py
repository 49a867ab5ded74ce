"""Idempotent batch jobs. Each reads its inputs and maintains tables under an output directory."""
