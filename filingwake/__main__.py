from filingwake.cli import main

main()
