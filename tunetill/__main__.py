from tunetill.cli import main

main()
