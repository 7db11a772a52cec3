import sys

from regmarket.cli import main

sys.exit(main())
