"""End-to-end batch jobs. Each takes its inputs and outputs as arguments and is safe to rerun if interrupted."""
