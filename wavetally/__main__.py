"""Run a job from the command line: `python -m wavetally --help`."""

from wavetally.cli import main

if __name__ == "__main__":
    main()
