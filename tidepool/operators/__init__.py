"""Reusable distributed operators: sliding windows, block-split ordered
scans, top-k, batch watermark simulation and keyed-table maintenance."""
