"""Where data comes from and goes to: store tables, the delivered export lines,
and the all-or-nothing load that turns one into the other."""
