"""CLI entry point. Run `python -m newsdesk` or pass this file to spark-submit."""

from newsdesk.cli import main

if __name__ == "__main__":
    main()
