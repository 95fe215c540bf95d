"""End-to-end batch jobs. Each takes its inputs and an output folder, and is safe to rerun."""
