"""``python -m turfline``: the command line of :mod:`turfline.cli`."""

from turfline.cli import main

main()
