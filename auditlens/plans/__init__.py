"""Report plans composed from the operators: usage report, dashboard, history, request replay."""
