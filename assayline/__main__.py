"""Entry point for ``python -m assayline``."""

from assayline.cli import main

raise SystemExit(main())
