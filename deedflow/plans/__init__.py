"""End-to-end batch jobs. Each can be interrupted at any point and safely rerun."""
