"""Column helpers. Everything here builds Catalyst expressions, so it runs inside whole-stage codegen."""
