"""Batch jobs that apply operators to lake tables. Each job can be interrupted at any point and safely rerun."""
